"""Language identification with a small convolutional network over bytes.

Filters two to four bytes wide slide over windows of 256 bytes; the strongest
response of each filter in a window feeds a softmax over the languages.  A text
gets the language with the highest mean log-probability over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.llm.sampling import per_label

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 256
# Training uses three windows of each of about this many texts a language.
TEXTS_PER_LANGUAGE = 600
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class ByteNetwork:
    """``filters[k]`` holds each filter's weight for a byte at its position ``k``."""

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        span = windows.shape[1] - len(self.filters) + 1
        total = self.filters[0][windows[:, :span]]
        for k in range(1, len(self.filters)):
            total += self.filters[k][windows[:, k : k + span]]
        return total

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        found = [self.responses(windows[i : i + 32]).max(axis=1) for i in range(0, len(windows), 32)]
        return _log_softmax(np.maximum(np.concatenate(found) + self.bias, 0) @ self.output + self.output_bias)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def windows_of(text: bytes) -> np.ndarray:
    """All of a text in rows of 256 bytes, padded with zeros, A-Z lower-cased."""
    rows = max(1, -(-len(text) // WINDOW))
    out = np.zeros((rows, WINDOW + max(WIDTHS) - 1), np.uint8)
    flat = np.zeros(rows * WINDOW, np.uint8)
    flat[: len(text)] = _LOWER[np.frombuffer(text, np.uint8)]
    out[:, :WINDOW] = flat.reshape(rows, WINDOW)
    return out


def train_network(texts: list[bytes], labels: list[str], steps: int = 1500, seed: int = 1) -> ByteNetwork:
    """Fit the network to one window of each text with Adam."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    windows = np.concatenate([windows_of(text[:WINDOW]) for text in texts])
    wanted = np.array([languages.index(label) for label in labels])
    n_filters = FILTERS * len(WIDTHS)
    within = np.repeat(WIDTHS, FILTERS)[None, :] > np.arange(max(WIDTHS))[:, None]
    weights = [
        rng.normal(0, 0.3, (max(WIDTHS), 256, n_filters)) * within[:, None, :],
        np.zeros(n_filters),
        rng.normal(0, 0.3, (n_filters, len(languages))),
        np.zeros(len(languages)),
    ]
    weights = [w.astype(np.float32) for w in weights]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(windows), 64)
        batch, network = windows[chosen], ByteNetwork(languages, *weights)
        found = network.responses(batch)
        place = found.argmax(axis=1)
        hidden = np.maximum(found.max(axis=1) + weights[1], 0)
        error = np.exp(_log_softmax(hidden @ weights[2] + weights[3]))
        error[np.arange(len(batch)), wanted[chosen]] -= 1
        error /= len(batch)
        back = (error @ weights[2].T) * (hidden > 0)
        slopes = [np.zeros_like(weights[0]), back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
        for k in range(max(WIDTHS)):
            bytes_there = np.take_along_axis(batch, place + k, axis=1)
            np.add.at(slopes[0][k], (bytes_there, np.arange(n_filters)[None, :]), back)
        slopes[0] *= within[:, None, :]
        rate = 0.01 * (1 - step / (steps + 1))
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            weights[i] -= (
                rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-6)
            ).astype(np.float32)
    return ByteNetwork(languages, *weights)


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Train on a bounded sample of ``labelled``; None if no row has a text and a language."""
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).where("length(text) > 0")
    sample, _ = per_label(rows, "id", "lang", TEXTS_PER_LANGUAGE)
    start = "cast(pmod(xxhash64(id, part), greatest(length(text) - 200, 1)) as int) + 1"
    parts = sample.select("lang", "id", "text", F.explode(F.array(*map(F.lit, range(3)))).alias("part"))
    found = parts.select("id", "part", "lang", F.expr(f"substring(text, {start}, {WINDOW})").alias("text")).collect()
    if not found:
        return None
    found.sort(key=lambda r: (str(r.id), r.part, r.text))
    return train_network([r.text.encode() for r in found], [r.lang for r in found])


def predict_languages(
    docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text alone.

    Texts that are null or hold no letter get ``und`` with score 0, as do all
    texts without a network.  Repeated rows are judged alike; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            lettered = [i for i, t in enumerate(texts) if t and network and any(map(str.isalpha, t))]
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            group: list[int] = []
            rows: list[np.ndarray] = []

            def judge() -> None:
                found = network.log_probabilities(np.concatenate(rows))
                starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
                means = np.add.reduceat(found, starts, axis=0) / np.array([[len(r)] for r in rows])
                shares = np.exp(_log_softmax(means))
                for i, share in zip(group, shares):
                    languages[i], scores[i] = network.languages[share.argmax()], float(min(share.max(), 1))

            for i in lettered:
                group.append(i)
                rows.append(windows_of(texts[i].encode()))
                if len(rows) == 256 or len(rows[-1]) > 256 or i == lettered[-1]:
                    judge()
                    group, rows = [], []
            yield pa.record_batch(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double").withColumnRenamed("doc_id", id_col)
