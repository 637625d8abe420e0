"""Suffix sorting by induction, with queues that move to disk.

The text is a sequence of symbols cut by zeros.  A suffix is of falling kind if
it is larger than the next one, else of rising kind; a rising suffix behind a
falling one is a valley.  Valleys are sorted first, by the same function applied
to the names of the stretches between them.  All other suffixes are then induced:
passing over sorted suffixes, the suffix one position before each joins the queue
of its first symbol, and every queue fills up in sorted order.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Sorted positions kept in memory before queues move to disk.
MEMORY_ITEMS = 64_000_000
# Names are sorted by induction while there are few of them, since each has a queue of its own.
FEW_SYMBOLS = 4096


class _Queues:
    """A queue of positions for each symbol; together a priority queue ordered by symbol."""

    def __init__(self, symbols: int):
        self.parts: list[list] = [[] for _ in range(symbols)]
        self.held = 0
        self.file = None

    def push(self, symbols: np.ndarray, positions: np.ndarray) -> None:
        """Add positions in order, each to the queue of its symbol."""
        if not len(positions):
            return
        order = np.argsort(symbols, kind="stable")
        symbols, positions = symbols[order], positions[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        for symbol, part in zip(symbols[np.append(0, cuts)].tolist(), np.split(positions, cuts)):
            self.parts[symbol].append(part)
        self.held += len(positions)
        if self.held > MEMORY_ITEMS:
            self._move_to_disk()

    def _move_to_disk(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for queue in self.parts:
            for i, part in enumerate(queue):
                if isinstance(part, np.ndarray):
                    start = self.file.seek(0, 2)
                    self.file.write(np.ascontiguousarray(part).data)
                    queue[i] = (start, len(part), part.dtype)
        self.held = 0

    def pop(self, symbol: int) -> np.ndarray:
        queue, self.parts[symbol] = self.parts[symbol], []
        found = []
        for part in queue:
            if isinstance(part, tuple):
                start, length, kind = part
                self.file.seek(start)
                part = np.frombuffer(self.file.read(length * kind.itemsize), kind)
            else:
                self.held -= len(part)
            found.append(part)
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; equal symbols follow the one behind them."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    kinds = np.append(text[ends[:-1]] < text[ends[:-1] + 1], True)
    return np.repeat(kinds, np.diff(ends, prepend=-1))


def _induce(text: np.ndarray, rising: np.ndarray, valleys: np.ndarray) -> np.ndarray:
    """The order of all suffixes from that of the valleys."""
    symbols = int(text.max()) + 1
    seeds = _Queues(symbols)
    seeds.push(text[valleys], valleys)
    falling, queues = _Queues(symbols), _Queues(symbols)

    def pass_on(found: np.ndarray, symbol: int, kind: bool) -> np.ndarray:
        """Queue the suffixes before ``found``; returns those that belong to the same queue."""
        before = found[found > 0] - 1
        before = before[rising[before] == kind]
        first = text[before]
        same = first == symbol
        queues.push(first[~same], before[~same])
        return before[same]

    for symbol in range(symbols):
        found = queues.pop(symbol)
        while len(found):
            falling.push(np.full(len(found), symbol), found)
            found = pass_on(found, symbol, False)
        pass_on(seeds.pop(symbol), symbol, False)
    order = []
    for symbol in reversed(range(symbols)):
        found = queues.pop(symbol)
        while len(found):
            order.append(found)
            found = pass_on(found, symbol, True)
        found = falling.pop(symbol)[::-1]
        order.append(found)
        pass_on(found, symbol, True)
    order.append(np.array([len(text) - 1]))
    return np.concatenate(order)[::-1]


def _refined(ranks: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tell apart equal ranks by ``more``; returns the new ranks and which of them are still shared.

    A rank is the number of smaller entries, so a group of equal ones can be
    refined without touching any other.
    """
    order = np.argsort(ranks * (int(more.max()) + 1) + more)
    ranks_in, more_in, at = ranks[order], more[order], np.arange(len(order))
    group = np.append(True, ranks_in[1:] != ranks_in[:-1])
    new = group | np.append(True, more_in[1:] != more_in[:-1])
    offset = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
    refined, shared = np.empty_like(ranks), np.empty(len(ranks), bool)
    refined[order] = ranks_in + offset
    shared[order] = ~(new & np.append(new[1:], True))
    return refined, shared


def _names(text: np.ndarray, rising: np.ndarray, valleys: np.ndarray) -> np.ndarray:
    """Ranks of the stretches from each valley to the next."""
    lengths = np.diff(valleys, append=len(text) - 1) + 1
    width = (2 * int(text.max()) + 2).bit_length()
    # Room is left for the rank in front of the symbols.
    step = max(1, (62 - len(valleys).bit_length()) // width)
    kinds = ((text.astype(np.int64) << 1) | rising) + 1
    ranks, at, open_rows = np.zeros(len(valleys), np.int64), 0, np.arange(len(valleys))
    while len(open_rows):
        start, left = valleys[open_rows] + at, lengths[open_rows] - at
        key = np.zeros(len(open_rows), np.int64)
        for k in range(step):
            key = (key << width) + np.where(k < left, kinds[np.minimum(start + k, len(text) - 1)], 0)
        ranks[open_rows], shared = _refined(ranks[open_rows], key)
        open_rows, at = open_rows[shared & (left > step)], at + step
    return ranks


def _by_doubling(ranks: np.ndarray, depth: int) -> np.ndarray:
    """Order of suffixes by their first ``depth`` symbols at least; ranks of pairs replace ranks."""
    reach, open_rows = 1, np.arange(len(ranks))
    while reach < depth and len(open_rows):
        ahead = open_rows + reach
        more = np.where(ahead < len(ranks), ranks[np.minimum(ahead, len(ranks) - 1)] + 1, 0)
        refined, shared = _refined(ranks[open_rows], more)
        ranks = ranks.copy()
        ranks[open_rows] = refined
        open_rows, reach = open_rows[shared], 2 * reach
    return np.argsort(ranks)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` sorted by what follows them, right for ``depth`` symbols at least.

    ``text`` holds non-negative integers and ends with a single 0.
    """
    rising = _rising(text)
    valleys = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(valleys) > 1:
        names = _names(text, rising, valleys)
        distinct = np.unique(names) if len(names) > FEW_SYMBOLS else names
        if len(distinct) < min(len(names), FEW_SYMBOLS):
            order = suffix_order(np.searchsorted(distinct, names), depth)
        else:
            order = _by_doubling(names, depth // 2 + 1)
        valleys = valleys[order]
    return _induce(text, rising, valleys)
