"""Remove passages that an earlier document already holds, byte by byte.

Every stretch of 50 bytes that also starts in a document with a smaller id goes,
wherever it lies in the text.  Suffix sorting finds these stretches.  To sort a
corpus in parts, each 50-byte window is assigned to its anchor: the 24-byte string
in it with the least hash.  Equal windows have equal anchors, so they meet in one
part, and only anchors that two documents share are of interest at all.

1. Texts are stored in blocks.  Each block names its anchors; those that occur in
   several documents come back to it.
2. The block sends the text around shared anchors to the parts, each distinct
   piece once, with the smallest id that holds it.
3. Each part sorts the suffixes of its pieces and answers, for each window of each
   piece, which document is the first to hold it.
4. The block removes what an earlier document holds.

Blocks stay where they are; only packed numbers and shared text travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.llm.staging import staged_by
from stocktally.llm.suffixes import suffix_order

# Bytes of the shortest passage that is removed, and of an anchor in it.
WINDOW = 50
ANCHOR = 24
# Bytes of text in a block, and those hashed at a time.
BLOCK_BYTES = 8_000_000
_CHUNK = 1 << 18
_REACH = WINDOW - ANCHOR + 1
# Odd numbers that mix bits.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_INVERSE = np.uint64(pow(int(_MIX[3]), -1, 1 << 64))
_NONE = np.uint64(2**64 - 1)
FIRST = np.iinfo(np.int64).min


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of equal rank side by side, compressed."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).reshape(-1)


def _powers(base: np.uint64) -> np.ndarray:
    out = np.full(_CHUNK + WINDOW, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class Pieces:
    """Runs of windows with one anchor in the texts of a block.

    ``starts``, ``counts``: the windows; ``anchors``; ``keys``: hashes of the
    text that the windows cover; ``docs``: the document's number in the block.
    """

    def __init__(self, text: bytes, sizes: np.ndarray):
        ends = np.cumsum(sizes)
        inside = np.ones(len(text), bool)
        for start, end in zip((ends - sizes).tolist(), ends.tolist()):
            inside[max(start, end - WINDOW + 1) : end] = False
        padded = text + bytes(WINDOW + 16)
        up, down = _powers(_MIX[3]), _powers(_INVERSE)
        found = [self._chunk(padded, inside, at, up, down) for at in range(0, len(text), _CHUNK)]
        parts = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.uint64)] * 4
        self.starts, self.counts = parts[0].astype(np.int64), parts[1].astype(np.int64)
        self.anchors, self.keys = parts[2], parts[3]
        self.docs = np.searchsorted(ends, self.starts, side="right")

    @staticmethod
    def _chunk(padded: bytes, inside: np.ndarray, at: int, up: np.ndarray, down: np.ndarray):
        here = inside[at : at + _CHUNK]
        n, size = len(here), len(here) + WINDOW - ANCHOR
        words = np.ndarray((size + ANCHOR - 8,), "<u8", padded, at, (1,)).copy()
        hashes = words[:size] * _MIX[0] + words[8 : size + 8] * _MIX[1] + words[16 : size + 16] * _MIX[2]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX[3]
        hashes ^= hashes >> np.uint64(29)
        least, width = hashes >> np.uint64(8), 1
        while 2 * width <= _REACH:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:n], least[_REACH - width : _REACH - width + n])
        least = np.where(here, least, _NONE)
        cuts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        counts = np.diff(cuts, append=n)
        sums = np.append(np.uint64(0), np.cumsum(hashes * up[:size]))
        keys = (sums[cuts + counts + WINDOW - ANCHOR] - sums[cuts]) * down[cuts] + counts.astype(np.uint64)
        real = here[cuts]
        return cuts[real] + at, counts[real], least[cuts[real]], keys[real]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one behind the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _store(block_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts."""
    block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

    def finished() -> pa.RecordBatch:
        text = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
        columns = {
            "block": pa.array([block], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())),
            "sizes": pa.array([list(map(len, texts))], pa.list_(pa.int64())), "text": pa.array([text], pa.binary()),
        }
        return pa.record_batch(list(columns.values()), names=list(columns))

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(doc_id)
            texts.append(text or b"")
            size += len(texts[-1])
            if size >= block_bytes:
                yield finished()
                block, ids, texts, size = block + 1, [], [], 0
    if ids:
        yield finished()


class _Block:
    """One stored block, taken apart again."""

    def __init__(self, row: dict):
        self.ids, self.sizes = row["ids"], np.array(row["sizes"], np.int64)
        self.order = np.array([FIRST if i is None else i for i in self.ids], np.int64)
        self.text = zstandard.ZstdDecompressor().decompress(row["text"])
        self.pieces = Pieces(self.text, self.sizes)


def _name_anchors(parts: int):
    """The distinct anchors of each block by part; those that several of its documents share come twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pieces = _Block(row).pieces
                order = np.argsort(pieces.anchors, kind="stable")
                anchors, docs = pieces.anchors[order], pieces.docs[order]
                first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)])
                last = np.append(first[1:], len(anchors)) - 1
                named = np.repeat(anchors[first], 1 + (docs[first] != docs[last[: len(first)]]))
                part = (named % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                numbers, cuts = np.unique(part[order], return_index=True)
                packed = [_pack(np.diff(a, prepend=np.uint64(0))) for a in np.split(named[order], cuts[1:]) if len(a)]
                yield pa.record_batch(
                    [pa.array(np.full(len(numbers), row["block"])), pa.array(numbers), pa.array(packed, pa.binary())],
                    names=["block", "part", "anchors"],
                )

    return run


def _shared_anchors(named: pa.Table) -> pa.Table:
    """Of each block's anchors, those that another document holds too."""
    lists = [np.cumsum(_unpack(packed), dtype=np.uint64) for packed in named.column("anchors").to_pylist()]
    everything = np.sort(np.concatenate(lists))
    shared = np.unique(everything[1:][everything[1:] == everything[:-1]])
    found = []
    for one in lists if len(shared) else []:
        known = shared[np.minimum(np.searchsorted(shared, one), len(shared) - 1)] == one
        found.append(np.unique(one[known]))
    return pa.table({
        "block": named.column("block"),
        "anchors": pa.array(
            [_pack(np.diff(a, prepend=np.uint64(0))) if len(a) else None for a in found or [()] * len(lists)], pa.binary()
        ),
    })


_SENT = "block long, part long, keys binary, first binary, counts binary, text binary"


def _send(parts: int):
    """The distinct pieces of a block around shared anchors, by part."""

    def run(stored: pa.Table, shared: pa.Table) -> pa.Table:
        out: dict[str, list] = {name: [] for name in ("block", "part", "keys", "first", "counts", "text")}
        lists = [np.cumsum(_unpack(a), dtype=np.uint64) for a in shared.column("anchors").to_pylist() if a]
        for row in stored.to_pylist() if lists else []:
            block = _Block(row)
            pieces, text = block.pieces, np.frombuffer(block.text, np.uint8)
            wanted = np.flatnonzero(np.isin(pieces.anchors, np.concatenate(lists)))
            # Each distinct piece goes once, for the smallest id that holds it.
            order = wanted[np.lexsort((block.order[pieces.docs[wanted]], pieces.keys[wanted]))]
            keys = pieces.keys[order]
            order = order[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
            part = (pieces.anchors[order] % np.uint64(parts)).astype(np.int64)
            by_part = np.argsort(part, kind="stable")
            order, part = order[by_part], part[by_part]
            numbers, cuts = np.unique(part, return_index=True)
            for number, rows in zip(numbers.tolist(), np.split(order, cuts[1:])):
                counts = pieces.counts[rows]
                covered = text[_ranges(pieces.starts[rows], counts + WINDOW - 1)]
                out["block"].append(row["block"])
                out["part"].append(number)
                out["keys"].append(_pack(pieces.keys[rows]))
                out["first"].append(_pack(block.order[pieces.docs[rows]]))
                out["counts"].append(_pack(counts))
                out["text"].append(zstandard.ZstdCompressor(level=1).compress(covered.tobytes()))
        kinds = [pa.int64()] * 2 + [pa.binary()] * 4
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})

    return run


def first_holders(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each window of each piece, the smallest of ``first`` over all pieces that hold it.

    ``text`` has the pieces one behind the other, each ended by a 0 that occurs
    nowhere else; ``starts`` and ``counts`` say where a piece's windows are.
    """
    windows = _ranges(starts, counts)
    number = np.full(len(text), -1, np.int64)
    number[windows] = np.arange(len(windows))
    ranked = number[suffix_order(text, WINDOW)]
    ranked = ranked[ranked >= 0]
    at = windows[ranked]
    # Neighbours in suffix order hold the same window if their common prefix is as long as one.
    # Their last symbols tell most of them apart at once.
    equal = np.arange(len(at) - 1)
    for k in reversed(range(WINDOW)):
        equal = equal[text[at[equal] + k] == text[at[equal + 1] + k]]
    groups = np.delete(np.arange(len(at)), equal + 1)
    holders = np.repeat(first, counts)[ranked]
    least = np.repeat(np.minimum.reduceat(holders, groups), np.diff(groups, append=len(at)))
    out = np.empty(len(windows), np.int64)
    out[ranked] = least
    return out


def _answer(sent: pa.Table) -> pa.Table:
    """Sort the suffixes of one part; answers each block for the pieces that it sent."""
    rows = sent.select(["block", "keys", "first", "counts", "text"]).to_pylist()
    lists = [_unpack(row["keys"]) for row in rows]
    keys, first = np.concatenate(lists), np.concatenate([_unpack(row["first"], np.int64) for row in rows])
    counts = np.concatenate([_unpack(row["counts"], np.int64) for row in rows])
    text = b"".join(zstandard.ZstdDecompressor().decompress(row["text"]) for row in rows)
    begins = np.cumsum(counts + WINDOW - 1) - counts - WINDOW + 1
    # Blocks may send the same piece: it is sorted once, for the smallest id.
    order = np.lexsort((first, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    chosen, place = order[new], np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    counts, first = counts[chosen], first[chosen]
    lengths = counts + WINDOW - 1
    ends = np.cumsum(lengths + 1)
    marked = np.zeros(int(ends[-1]), np.uint16)
    starts = ends - lengths - 1
    covered = np.frombuffer(text, np.uint8)[_ranges(begins[chosen], lengths)]
    marked[_ranges(starts, lengths)] = covered.astype(np.uint16) + 1
    found = first_holders(marked, starts, counts, first)
    begins, answers, at = np.cumsum(counts) - counts, [], 0
    for one in lists:
        mine = place[at : at + len(one)]
        answers.append(_pack(found[_ranges(begins[mine], counts[mine])]))
        at += len(one)
    return pa.table({
        "block": pa.array([row["block"] for row in rows], pa.int64()),
        "keys": pa.array([row["keys"] for row in rows], pa.binary()),
        "holders": pa.array(answers, pa.binary()),
    })


_CLEANED = "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def _clean(stored: pa.Table, answers: pa.Table) -> pa.Table:
    """Remove the windows of a block that an earlier document holds."""
    out: dict[str, list] = {"id": [], "n_bytes": [], "removed": [], "kept": []}
    rows = answers.to_pylist()
    keys = np.concatenate([np.zeros(0, np.uint64), *(_unpack(row["keys"]) for row in rows)])
    holders = np.concatenate([np.zeros(0, np.int64), *(_unpack(row["holders"], np.int64) for row in rows)])
    order = np.argsort(keys)
    for row in stored.to_pylist():
        block = _Block(row)
        pieces, text = block.pieces, np.frombuffer(block.text, np.uint8)
        change = np.zeros(len(text) + 1, np.int32)
        if len(keys):
            place = order[np.minimum(np.searchsorted(keys, pieces.keys, sorter=order), len(keys) - 1)]
            mine = np.flatnonzero(keys[place] == pieces.keys)
            place, counts = place[mine], pieces.counts[mine]
            # The answers follow the keys, one number for each window.
            lengths = np.zeros(len(keys), np.int64)
            lengths[place] = counts
            found = holders[_ranges((np.cumsum(lengths) - lengths)[place], counts)]
            at = _ranges(pieces.starts[mine], counts)
            gone = at[found < np.repeat(block.order[pieces.docs[mine]], counts)]
            # Each window start occurs once, so plain addition counts them all.
            change[gone] += 1
            change[gone + WINDOW] -= 1
        removed = np.cumsum(change[:-1]) > 0
        end = 0
        for doc_id, size in zip(block.ids, block.sizes.tolist()):
            start, end = end, end + size
            gone = removed[start:end]
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            out["id"].append(doc_id)
            out["n_bytes"].append(size)
            out["removed"].append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            out["kept"].append((text[start:end][~gone] if edges else text[start:end]).tobytes())
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = [pa.int64(), pa.int64(), spans, pa.binary()]
    return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Texts without the passages of 50 bytes or more that a document with a smaller id holds.

    Returns a row for each input row: the id, ``n_bytes``, ``removed`` (maximal
    runs of bytes, ends exclusive) and ``kept`` (what is left, as UTF-8 bytes;
    a cut may fall inside a character).  Passages are judged on the input, not on
    what is left, and never cross documents.  Null texts are empty.  Rows that
    repeat an id are not held against each other; null ids come before all others.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    blocks = staged_by(
        texts.mapInArrow(partial(_store, block_bytes), "block long, ids array<long>, sizes array<long>, text binary"),
        "block",
        "text-blocks",
    )
    # More parts for more blocks, so that a part stays smaller than a block at any size.
    parts = max(16, 2 * blocks.count())
    named = blocks.mapInArrow(_name_anchors(parts), "block long, part long, anchors binary")
    shared = named.groupBy("part").applyInArrow(_shared_anchors, "block long, anchors binary")
    sent = blocks.groupBy("block").cogroup(shared.where("anchors is not null").groupBy("block"))
    answers = (
        sent.applyInArrow(_send(parts), _SENT)
        .groupBy("part")
        .applyInArrow(_answer, "block long, keys binary, holders binary")
    )
    cleaned = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_clean, _CLEANED)
    return cleaned.withColumnRenamed("id", id_col)
