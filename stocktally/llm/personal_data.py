"""Personal data in texts: exact patterns, and a semi-Markov random field for the rest.

The patterns define emails, IP addresses, cards and phone numbers.  The random
field scores whole spans of one to five tokens, with features of the span as a
unit (its shape, its count of digits, its randomness, the word before it), and
dynamic programming picks the boundaries and kinds that score best together.
It adds credentials and variants that the patterns miss.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.llm.sampling import per_label

KINDS = ("email", "ip", "card", "phone", "secret")
MAX_TOKENS = 5
# Documents with a digit or an at sign that training reads, and the longest of them.
TRAINING_TEXTS = 1_500
TRAINING_CHARS = 20_000
TRAINING_TOKENS = 30

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
# Lookbehinds keep a search from starting again inside a run that has failed.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
# What marks a token that can belong to personal data: a digit, an at sign, or a telling name before it.
_WORTH = re.compile(r"""[0-9@]|password=|(?:(?<=token = )|(?<=secret = )|(?<=api_key = ))\"""")
_TOKEN = re.compile(r"\S+")
# Credentials to learn from: key ids with a fixed prefix, and long random values after a telling name.
_SECRETS = re.compile(
    r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b"
    r"|(?<=password=)[^\s\"']{8,}"
    r"|(?:(?<=token = \")|(?<=secret = \")|(?<=api_key = \"))[^\s\"]{16,}"
)

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_END.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free, "email"
        else:
            free = max(free, at + 1)
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of the four patterns, each kind by itself, in order."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((*match.span(), "ip"))
    for kind, pattern, low, high in (("card", _CARD, 12, 19), ("phone", _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if low <= len(digits) <= high and (kind == "phone" or passes_luhn(digits)):
                found.append((*match.span(), kind))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def _apart(spans: list[Span], known: list[Span]) -> list[Span]:
    """The ``spans`` that overlap none of the ``known`` ones, which are in order."""
    starts = [start for start, _, _ in known]
    furthest = [0, *accumulate((end for _, end, _ in known), max)]
    return [span for span in spans if furthest[bisect_left(starts, span[1])] <= span[0]]


def _regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Token spans around each token that can belong to personal data, two tokens of context included."""
    region: list[tuple[int, int]] = []
    recent: list[tuple[int, int]] = []
    quiet = 0
    for match in _TOKEN.finditer(text):
        span = match.span()
        if _WORTH.search(text, *span):
            region += recent
            region.append(span)
            recent, quiet = [], 0
        elif region and quiet < 2:
            region.append(span)
            quiet += 1
        else:
            if region:
                yield region
                recent, region = region[-2:], []
            recent = [*recent[-1:], span]
    if region:
        yield region


_EDGES = re.compile(r"""^(?:[a-z_]+=)?["'(<\[]*|["')>\],;:.!?]*$""")


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without a leading ``name=``, quotes, brackets and closing punctuation."""
    left, right = start, end
    head = _EDGES.match(text[start:end])
    if head:
        left = start + head.end()
    while right > left and text[right - 1] in "\"')>],;:.!?":
        right -= 1
    if left - start and text[left - 1] == "(" and ")" in text[left:right]:
        left -= 1
    return left, right


def _span_features(text: str, tokens: list[tuple[int, int]], i: int, j: int) -> list[str]:
    """Features of tokens ``i`` to ``j - 1`` as one span."""
    start, end = _trimmed(text, tokens[i][0], tokens[j - 1][1])
    span = text[start:end]
    digits = sum(c.isdigit() for c in span)
    letters = sum(c.isalpha() for c in span)
    shape = re.sub("9+", "9", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]", "9", span))))
    mixed = re.sub("[Aa9]{3,}", "*", shape)
    counts = Counter(span)
    randomness = -sum(n / len(span) * log2(n / len(span)) for n in counts.values()) if span else 0.0
    lead = text[tokens[i][0] : start]
    before = text[slice(*tokens[i - 1])] if i else ""
    return [
        f"tokens {j - i}",
        f"shape {mixed[:24]}",
        f"digits {min(digits, 20)}",
        f"letters {min(letters, 20) // 4} digits {min(digits, 20) // 4}",
        f"length {min(len(span), 48) // 6} random {int(randomness * 2)}",
        f"lead {lead.lower()[:12]} plain {letters == len(span)}",
        f"before {before.lower()[-12:] if not before.isalpha() else 'word'} tokens {j - i}",
        f"at {'@' in span} dots {min(span.count('.'), 4)} plus {span[:1] == '+'}",
        f"telling {bool(digits or '@' in span)} first {span[:1].isalnum()} last {span[-1:].isalnum()}",
    ]


def _segments(text: str, tokens: list[tuple[int, int]]) -> list[list[tuple[int, range]]]:
    """For each end, the starts of possible segments and the labels that each may have.

    A span starts and ends at tokens that can belong to it; plain text goes token by token.
    """
    worth = [_WORTH.search(text, *token) is not None for token in tokens]
    out: list[list[tuple[int, range]]] = [[]]
    for j in range(1, len(tokens) + 1):
        ends = [(i, range(1, len(KINDS) + 1)) for i in range(max(0, j - MAX_TOKENS), j - 1) if worth[i] and worth[j - 1]]
        out.append([*ends, (j - 1, range(len(KINDS) + 1 if worth[j - 1] else 1))])
    return out


@dataclass
class SpanField:
    """Weights of each feature for plain text and for each kind, and of neighbouring kinds."""

    weights: dict[str, list[float]]
    follows: list[list[float]]

    def best(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The best split of a region into ``(first, past last, label)``; label 0 is plain text."""
        labels = range(len(KINDS) + 1)
        scores = [[0.0] + [-1e9] * len(KINDS)]
        back: list[list[tuple[int, int]]] = [[(0, 0)] * len(labels)]
        segments = _segments(text, tokens)
        for j in range(1, len(tokens) + 1):
            row, came = [-1e18] * len(labels), [(0, 0)] * len(labels)
            for i, kinds in segments[j]:
                values = [0.0] * len(labels)
                for feature in _span_features(text, tokens, i, j):
                    for label, weight in enumerate(self.weights.get(feature, ())):
                        values[label] += weight
                for label in kinds:
                    earlier = max(labels, key=lambda k: scores[i][k] + self.follows[k][label])
                    total = scores[i][earlier] + self.follows[earlier][label] + values[label]
                    if total > row[label]:
                        row[label], came[label] = total, (i, earlier)
            scores.append(row)
            back.append(came)
        out, j = [], len(tokens)
        label = max(labels, key=lambda k: scores[j][k])
        while j:
            i, earlier = back[j][label]
            out.append((i, j, label))
            j, label = i, earlier
        return out[::-1]

    def spans(self, text: str) -> list[Span]:
        found = []
        for tokens in _regions(text):
            for i, j, label in self.best(text, tokens):
                if label:
                    start, end = _trimmed(text, tokens[i][0], tokens[j - 1][1])
                    if start < end:
                        found.append((start, end, KINDS[label - 1]))
        return found


def _known_split(text: str, tokens: list[tuple[int, int]], known: list[Span]) -> list[tuple[int, int, int]]:
    """The split of a region that its known spans imply."""
    out, i = [], 0
    while i < len(tokens):
        label, j = 0, i + 1
        for start, end, kind in known:
            if start < tokens[i][1] and end > tokens[i][0]:
                label = KINDS.index(kind) + 1
                while j < len(tokens) and tokens[j][0] < end and j - i < MAX_TOKENS:
                    j += 1
                break
        out.append((i, j, label))
        i = j
    return out


def _variants(text: str, known: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The text itself, and short copies in which a span looks as the patterns do not expect it.

    The first phone number loses its plus sign and country code, the first
    credential its digits.
    """
    yield text, known
    for kind, digits, instead in (("phone", r"^\+[0-9]+[ .-]", ""), ("secret", "[0-9]", "e")):
        span = next((s for s in known if s[2] == kind), None)
        if span:
            start, end, _ = span
            changed = re.sub(digits, instead, text[start:end])
            around = text[max(0, start - 40) : start], text[end : end + 40]
            if changed != text[start:end] and not _TELLING.search("".join(around)):
                yield around[0] + changed + around[1], [(len(around[0]), len(around[0]) + len(changed), kind)]


class _Lattices:
    """The possible segments of many regions side by side, for the likelihood of their known splits."""

    def __init__(self, examples: list[tuple[str, list[tuple[int, int]], list[tuple[int, int, int]]]]):
        self.labels = len(KINDS) + 1
        self.lengths = np.array([len(tokens) for _, tokens, _ in examples])
        self.names: dict[str, int] = {}
        places, features, allowed, wanted = [], [], [], []
        self.known_follows = np.zeros((self.labels, self.labels))
        for n, (text, tokens, split) in enumerate(examples):
            known, earlier = {(i, j): label for i, j, label in split}, 0
            for _, _, label in split:
                self.known_follows[earlier, label] += 1
                earlier = label
            for j, ends in enumerate(_segments(text, tokens)):
                for i, kinds in ends:
                    places.append((n, j, j - i - 1))
                    found = _span_features(text, tokens, i, j)
                    features.append([self.names.setdefault(name, len(self.names)) for name in found])
                    allowed.append([0.0 if label in kinds else -1e9 for label in range(self.labels)])
                    wanted.append([float(known.get((i, j)) == label) for label in range(self.labels)])
        self.places, self.features = tuple(np.array(places).T), np.array(features)
        self.allowed, self.wanted = np.array(allowed), np.array(wanted)

    def _count(self, shares: np.ndarray) -> np.ndarray:
        """How often each feature occurs with each label."""
        flat = self.features.ravel()
        each = np.repeat(shares, self.features.shape[1], axis=0)
        return np.stack([np.bincount(flat, column, len(self.names)) for column in each.T], axis=1)

    def gradient(self, weights: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope of the log-likelihood: what the known splits hold less what the model expects."""
        rows, steps = len(self.lengths), int(self.lengths.max())
        scores = np.full((rows, steps + 1, MAX_TOKENS, self.labels), -1e9)
        scores[self.places] = weights[self.features].sum(axis=1) + self.allowed
        # ahead[:, i]: all ways to position i, by the label of the segment that starts there.
        ends, ahead = np.full((2, rows, steps + 1, self.labels), -1e9)
        ends[:, 0, 0] = 0
        for j in range(steps + 1):
            if j:
                reach = min(j, MAX_TOKENS)
                ends[:, j] = _log_sum(ahead[:, j - reach : j][:, ::-1] + scores[:, j, :reach], 1)
            ahead[:, j] = _log_sum(ends[:, j, :, None] + follows, 1)
        total = _log_sum(ends[np.arange(rows), self.lengths], 1)
        # rest[:, j]: all ways from position j on, by the label of the segment that ends there.
        rest = np.full((rows, steps + 1, self.labels), -1e9)
        expected_follows = np.zeros_like(follows)
        for i in reversed(range(steps + 1)):
            reach = min(steps - i, MAX_TOKENS)
            if reach:
                d = np.arange(reach)
                starts = _log_sum(scores[:, i + 1 + d, d] + rest[:, i + 1 + d], 1)
                rest[:, i] = _log_sum(follows + starts[:, None], 2)
                pairs = ends[:, i, :, None] + follows + starts[:, None] - total[:, None, None]
                expected_follows += np.exp(np.minimum(pairs, 0)).sum(axis=0)
            rest[self.lengths == i, i] = 0
        n, j, d = self.places
        shares = np.exp(np.minimum(ahead[n, j - d - 1] + scores[self.places] + rest[n, j] - total[n, None], 0))
        return self._count(self.wanted - shares), self.known_follows - expected_follows


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(values - most).sum(axis=axis))


def train_field(texts: list[str], steps: int = 80, rate: float = 0.15, shrink: float = 0.05) -> SpanField:
    """Fit the field by the conditional likelihood of what the patterns and known credentials mark.

    Forward and backward sums over all splits give the exact slope; ``steps`` of
    Adam follow it, and ``shrink`` pulls weights towards 0.
    """
    size = len(KINDS) + 1
    examples = []
    for text in texts:
        known = pattern_spans(text) + [(*m.span(), "secret") for m in _SECRETS.finditer(text)]
        for variant, spans in _variants(text, sorted(known, key=_order)):
            for tokens in _regions(variant):
                # Long regions are cut up, so that all take few steps.
                for at in range(0, len(tokens), TRAINING_TOKENS):
                    part = tokens[at : at + TRAINING_TOKENS]
                    examples.append((variant, part, _known_split(variant, part, spans)))
    if not examples:
        return SpanField({}, [[0.0] * size for _ in range(size)])
    lattices = _Lattices(examples)
    values = [np.zeros((len(lattices.names), size)), np.zeros((size, size))]
    slopes, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        for k, slope in enumerate(lattices.gradient(*values)):
            slope = slope - shrink * values[k]
            slopes[k] = 0.9 * slopes[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope**2
            mean, spread = slopes[k] / (1 - 0.9**step), squares[k] / (1 - 0.99**step)
            values[k] = values[k] + rate * mean / (np.sqrt(spread) + 1e-8)
    weights, follows = (v.tolist() for v in values)
    return SpanField({name: weights[i] for name, i in lattices.names.items()}, follows)


def learn_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SpanField:
    """Train on about ``TRAINING_TEXTS`` of the texts that hold a digit or an at sign, chosen by a hash of their ids."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    telling = texts.where(f"length(text) <= {TRAINING_CHARS} and text rlike '[0-9@]'")
    chosen, _ = per_label(telling.withColumn("label", F.lit(1)), "id", "label", TRAINING_TEXTS)
    return train_field([row.text for row in chosen.orderBy("id", "text").collect()])


def find_personal_data(
    docs: DataFrame, field: SpanField, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, base, spans`` of each row: arrays of ``kind, start, end`` in code points.

    ``base`` holds the matches of the patterns, ``spans`` those and the spans
    of the random field that overlap none of them.  Both are in order of start
    and kind.  Null and empty texts hold none.  Repeated rows are searched
    alike; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            base, spans = [], []
            for text in batch.column(1).to_pylist():
                known = more = []
                if text and _WORTH.search(text):
                    known = pattern_spans(text)
                    more = _apart(field.spans(text), known)
                for out, found in ((base, known), (spans, sorted(known + more, key=_order))):
                    out.append([{"kind": k, "start": a, "end": b} for a, b, k in found])
            yield pa.record_batch(
                [batch.column(0), pa.array(base, pa.list_(item)), pa.array(spans, pa.list_(item))],
                names=["doc_id", "base", "spans"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = "array<struct<kind:string,start:long,end:long>>"
    return texts.mapInArrow(run, f"doc_id long, base {items}, spans {items}").withColumnRenamed("doc_id", id_col)
