"""Toxicity by compression distance.

One zstandard dictionary is trained on ordinary text; a second is the same
behind the words that toxic texts use more often.  A window of text that the second
compresses better than the first sounds toxic.  So does a group of eight words,
wherever in the text it starts, and a calibrated logistic curve turns the gains
of a whole text into a score.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.llm.sampling import per_label

WINDOW = 128
GROUP = 8
# The shortest repeat that compression looks for.
MATCH = 4
# About this many texts of each label are sampled.  Longer texts are not used for training.
TEXTS_PER_LABEL = 3_000
TRAINING_CHARS = 20_000
ORDINARY_BYTES = 16_384
TOXIC_BYTES = 4_096
_WORD = re.compile(r"\w+")
_GROUP_WORD = re.compile(rb"[^\x00-\x20!-@\[-`{-~]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, of which ``toxic`` ends with ``ordinary``, and the weights of the curve."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_with_constant(features) @ np.array(self.weights), -30, 30)))


@lru_cache(maxsize=4)
def _sizer(dictionary: bytes):
    """A function that gives the compressed size of a window."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=4, min_match=MATCH, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(dict_data=content, compression_params=parameters).compress
    return lambda window: len(compress(window))


def _any_of(strings: list[bytes]) -> bytes:
    """An expression for any of the sorted strings that tries each shared beginning once."""
    if b"" in strings:
        return b""
    tails = [re.escape(head) + _any_of([s[1:] for s in same]) for head, same in groupby(strings, lambda s: s[:1])]
    return b"(?:" + b"|".join(tails) + b")"


def _heads(data: np.ndarray) -> np.ndarray:
    """A 16-bit hash of the four bytes from each position on."""
    wide = data.astype(np.uint32)
    four = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return four * np.uint32(0x9E3779B1) >> np.uint32(16)


@lru_cache(maxsize=4)
def _finder(ordinary: bytes, toxic: bytes):
    """A function that finds the shortest strings that only the toxic dictionary can match.

    Data without such a string has the same size with both dictionaries: the
    ordinary text stands last in both, and compression prefers the later of
    two equal matches.
    """
    own = len(toxic) - len(ordinary)
    only = set()
    for start in range(own):
        end = start + MATCH
        while end <= own and toxic[start:end] in ordinary:
            end += 1
        only.add(toxic[start:end])
    only = sorted(s for s in only if len(s) >= MATCH and s[1:] not in only)
    match = re.compile(_any_of(only), re.DOTALL).match
    known = np.zeros(1 << 16, bool)
    for string in only:
        known[_heads(np.frombuffer(string[:MATCH], np.uint8))] = True

    def find(data: bytes) -> Iterator[tuple[int, int]]:
        if len(data) >= MATCH:
            for start in np.flatnonzero(known[_heads(np.frombuffer(data, np.uint8))]).tolist():
                if found := match(data, start):
                    yield found.span()

    return find


def gains(text: str, ordinary: bytes, toxic: bytes) -> list[float]:
    """What the toxic dictionary saves on a text.

    The best group of words, the best window, the mean window, the number of
    groups that save three bytes or more for each window, and the logarithm of
    the number of windows.  ``toxic`` must end with ``ordinary``.
    """
    plain, loaded, find = _sizer(ordinary), _sizer(toxic), _finder(ordinary, toxic)
    data = text.lower().encode()
    windows = max(1, -(-len(data) // WINDOW))
    saved = [0] * windows
    for i in sorted({start // WINDOW for start, end in find(data) if start // WINDOW == (end - 1) // WINDOW}):
        window = data[i * WINDOW : (i + 1) * WINDOW]
        saved[i] = plain(window) - loaded(window)

    words = _GROUP_WORD.findall(data)
    line = b" " + b" ".join(words) + b" "
    gaps = list(accumulate(map(len, words), lambda gap, size: gap + size + 1, initial=0))
    best = strong = done = 0
    for start, end in find(line):
        first = max(done, bisect_left(gaps, end - 1) - GROUP)
        done = max(done, min(bisect_right(gaps, start), max(1, len(words) - GROUP + 1)))
        for j in range(first, done):
            group = line[gaps[j] : gaps[min(j + GROUP, len(words))] + 1]
            gain = plain(group) - loaded(group)
            best, strong = max(best, gain), strong + (gain >= 3)
    return [best, max(saved), sum(saved) / windows, strong / windows, float(np.log(windows))]


def _with_constant(features: np.ndarray) -> np.ndarray:
    best, most, mean, strong, size = features.T
    return np.column_stack([best, most, mean, np.sqrt(strong), size, best * size, np.minimum(best, 4), np.ones(len(best))])


def telling_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words that toxic texts use ten times as often, in many different surroundings.

    "Many" is one surrounding for each hundred toxic texts, and five at least.

    Counting surroundings instead of uses keeps copied passages from passing
    their words off as typical.
    """
    many = max(5, len(toxic) // 100)
    lists = [[_WORD.findall(text.lower()) for text in texts] for texts in (toxic, ordinary)]
    sizes = [max(1, sum(map(len, words))) for words in lists]
    uses = [Counter(word for words in texts for word in words) for texts in lists]
    likely = {
        word for word, n in uses[0].items() if n >= many and n / sizes[0] >= 5 * uses[1][word] / sizes[1]
    }
    around: list[dict[str, set]] = [defaultdict(set), defaultdict(set)]
    for texts, found in zip(lists, around):
        for words in texts:
            for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                if word in likely:
                    found[word].add((before, after))
    totals = [len(set(uses[i])) + sum(map(len, around[i].values())) for i in (0, 1)]
    ratio = totals[0] / totals[1] if totals[1] else 1
    telling = [
        word for word, places in around[0].items()
        if len(places) >= many and len(places) >= 10 * ratio * (len(around[1].get(word, ())) + 0.5)
    ]
    return sorted(telling, key=lambda word: (len(around[0][word]), word))


def _ordinary_dictionary(texts: list[str]) -> bytes:
    windows = [
        text[i : i + 256].lower().encode() for text in texts for i in range(0, max(1, len(text)), 256)
    ]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, windows[:: max(1, len(windows) // 20_000)]).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from
        return b" ".join(windows)[-ORDINARY_BYTES:] or b" "


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a light ridge, by Newton's method."""
    x = _with_constant(features)
    found = np.zeros(x.shape[1])
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (weights * (labels - likely)) - 0.1 * found
        curve = (x * (weights * likely * (1 - likely))[:, None]).T @ x + 0.1 * np.eye(len(found))
        step = np.linalg.solve(curve, slope)
        found += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return found


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The ordinary dictionary, and the same behind the words that tell toxic texts."""
    base = _ordinary_dictionary(ordinary)
    telling = " " + " ".join(telling_words(toxic, ordinary)) + " "
    return base, telling.encode()[-TOXIC_BYTES:] + base


def train_model(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Train on texts of both labels; ``toxic_share`` is how common toxic texts are.

    Dictionaries from two thirds of the texts calibrate the curve on the rest;
    the model's own dictionaries come from all texts.
    """
    learn = [[text for i, text in enumerate(texts) if i % 3] for texts in (toxic, ordinary)]
    held = toxic[::3] + ordinary[::3]
    labels = np.array([1.0] * len(toxic[::3]) + [0.0] * len(ordinary[::3]))
    base, loaded = train_dictionaries(toxic, ordinary)
    if len(set(labels)) < 2:
        constant = np.log(max(toxic_share, 1e-3) / max(1 - toxic_share, 1e-3))
        return ToxicityModel(base, loaded, (0.0,) * 7 + (float(constant),))
    first = train_dictionaries(*learn)
    features = np.array([gains(text, *first) for text in held])
    weights = np.where(labels == 1, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
    return ToxicityModel(base, loaded, tuple(fit_logistic(features, labels, weights).tolist()))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Train on a bounded sample of the documents that ``labels`` marks 0 or 1."""
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    marked = marked.where("toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    sample, counts = per_label(marked, "id", "toxic", TEXTS_PER_LABEL)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (
        texts.where(f"length(text) between 1 and {TRAINING_CHARS}").join(F.broadcast(sample), "id").collect()
    )
    rows.sort(key=lambda r: (str(r.id)[::-1], r.text))  # an order that mixes neighbouring ids
    toxic, ordinary = ([r.text for r in rows if r.toxic == label] for label in (1, 0))
    total = sum(counts.values())
    return train_model(toxic, ordinary, counts.get(1, 0) / total if total else 0.0)


def _scores(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    features = np.array([gains(text or "", model.ordinary, model.toxic) for text in texts]).reshape(-1, 5)
    return model.score(features) * np.array([bool(text) for text in texts], float)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` of every row, from its whole text alone.

    ``predicted`` is 1 for scores of 0.5 or more.  Null texts count as empty
    and are not toxic.  Repeated rows are scored alike; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(batch.column(1).to_pylist(), model)
            yield pa.record_batch(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(scores >= 0.5).cast(pa.int32())],
                names=["doc_id", "score", "predicted"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, predicted int").withColumnRenamed("doc_id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that the model calls toxic; columns unchanged.

    Null and empty texts stay; repeated rows share their fate.
    """
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place).to_pylist(), model) < 0.5))

    return docs.mapInArrow(run, docs.schema)
