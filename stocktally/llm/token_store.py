"""Token ids of a corpus in entropy-coded files.

A store is a folder of three Parquet tables:

* ``code``: ``id, length`` of the canonical Huffman code, at most 16 bits long,
  built from the counts of all ids;
* ``segments``: rows in ascending document order, each with the documents it
  holds, the ``payload`` bits of their ids, and in ``checkpoints`` the bit at
  which every block of 512 ids begins, so blocks decode independently;
* ``offsets``: how many ids the files before each one hold.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocktally.llm.pieces import PATTERN, PieceValues
from stocktally.llm.staging import staged

MAX_BITS = 16
BLOCK_IDS = 512
SEGMENT_IDS = 1 << 20
# Pieces of text and words whose ids a worker remembers.
KNOWN_PIECES = 500_000
KNOWN_WORDS = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the letters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte if byte in shown else 256 + hidden.index(byte)) for byte in range(256)}


class TextEncoder:
    """Encodes texts with the tokenizers library's model, repeated words from memory."""

    letters = _byte_letters()
    split = regex.compile(PATTERN).findall

    def __init__(self, definition: str):
        self.model = Tokenizer.from_str(definition).model
        self.words: dict[str, bytes] = {}
        self.pieces = PieceValues(self._piece)

    def _word(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(self.letters)
        self.words[word] = found = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        return found

    def _piece(self, piece: str) -> bytes:
        # A word of letters is one token of the split pattern.
        words = (piece,) if piece[1:].isalpha() and piece[0] == " " else self.split(piece)
        return b"".join([self.words.get(word) or self._word(word) for word in words])

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers, the same as for the whole text at once."""
        encoded = self.pieces.of(text)
        for known, most in ((self.pieces, KNOWN_PIECES), (self.words, KNOWN_WORDS)):
            if len(known) > most:
                known.clear()
        return encoded


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def encode_documents(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id, ids`` of ``doc_id, text``: 32-bit ids as bytes, each document closed by ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            ids = [_narrow(encoder.encode(text.as_py() or "") + end) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.mapInArrow(run, "doc_id long, ids binary")


def _narrow(ids: bytes) -> bytes:
    """Ids as 16-bit integers after a zero byte, or as they are after a one where some are larger."""
    values = np.frombuffer(ids, "<u4")
    return b"\0" + values.astype("<u2").tobytes() if values.max(initial=0) < 1 << 16 else b"\1" + ids


def _widen(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, "<u4" if stored[0] else "<u2", offset=1).astype(np.uint32)


def count_ids(encoded: DataFrame) -> dict[int, int]:
    """How often each id occurs; at most one entry per id of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 500):
                stored = batch.column(0).slice(i, 500).to_pylist()
                found = np.bincount(np.concatenate([_widen(ids) for ids in stored]), minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], names=["id", "n"])

    found = encoded.select("ids").mapInArrow(run, "id long, n long")
    return {row.id: row.n for row in found.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``limit`` bits (package-merge)."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need more than {limit} bits")
    if n == 1:
        return np.ones(1, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    levels, merged = [], weights
    for _ in range(limit):
        levels.append(merged)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        rank = np.argsort(merged, kind="stable")
        levels[-1] = (levels[-1], rank)
        merged = merged[rank]
    # levels[k][1] orders the symbols and packages of list k + 1; the first list holds symbols only.
    lengths = np.zeros(n, np.int64)
    take = 2 * n - 2
    for _, rank in reversed(levels[:-1]):
        symbols = int((rank[:take] < n).sum())
        lengths[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[:take] += 1
    out = np.zeros(n, np.int64)
    out[order] = lengths
    return out


class HuffmanCode:
    """Canonical code: shorter codes first, ids of one length in ascending order."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        spans = 1 << (MAX_BITS - lengths)
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(int(ids.max()) + 1, np.uint32)
        self.lengths = np.zeros(len(self.codes), np.int64)
        self.codes[ids] = starts
        self.lengths[ids] = lengths
        # What the next 16 bits mean: an id and the bits that it takes.
        self.table_ids = np.zeros(1 << MAX_BITS, np.uint32)
        self.table_lengths = np.ones(1 << MAX_BITS, np.int64)
        self.table_ids[: spans.sum()] = np.repeat(ids, spans)
        self.table_lengths[: spans.sum()] = np.repeat(lengths, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the position of each block's first bit."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        first, bits = starts >> 3, self.codes[ids] << (8 - (starts & 7)).astype(np.uint32)
        size = int((ends[-1] + 7) >> 3) + 3 if len(ids) else 3
        out = np.zeros(size)
        for k, shift in enumerate((16, 8, 0)):
            # Codes never share a bit, so adding them sets all bits.
            part = (bits >> np.uint32(shift)) & np.uint32(255)
            out[k:] += np.bincount(first, part, size - k)[: size - k]
        return out.astype(np.uint8).tobytes(), starts[::BLOCK_IDS]

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """All blocks advance together, one id a step."""
        data = np.frombuffer(payload, np.uint8).astype(np.uint32)
        data = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        out = np.zeros((BLOCK_IDS, len(checkpoints)), np.uint32)
        at = checkpoints.astype(np.int64)
        last = len(data) - 1
        for step in range(min(BLOCK_IDS, count)):
            ahead = (data[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32)) & np.uint32(0xFFFF)
            out[step] = self.table_ids[ahead]
            at += self.table_lengths[ahead]
        return out.T.reshape(-1)[:count]


def write_store(encoded: DataFrame, path: str) -> None:
    """Write ``doc_id, ids`` (from ``encode_documents``) as a store in ascending id order."""
    spark = encoded.sparkSession
    counts = count_ids(encoded)
    ids = np.array(sorted(counts), np.int64)
    lengths = code_lengths(np.array([counts[i] for i in ids.tolist()])) if len(ids) else ids
    rows = list(zip(ids.tolist(), lengths.tolist()))
    spark.createDataFrame(rows, "id long, length long").coalesce(1).write.parquet(f"{path}/code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(ids, lengths) if len(ids) else None
        part, before, docs, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            payload, checkpoints = code.encode(np.concatenate(parts))
            columns = {
                "part": pa.array([part], pa.int64()),
                "before": pa.array([before], pa.int64()),
                "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "counts": pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                "checkpoints": pa.array([checkpoints], pa.list_(pa.int64())),
                "payload": pa.array([payload], pa.binary()),
            }
            return pa.record_batch(list(columns.values()), names=list(columns))

        for batch in batches:
            for doc_id, stored in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs.append(doc_id)
                parts.append(_widen(stored))
                size += len(parts[-1])
                if size >= SEGMENT_IDS:
                    yield segment()
                    before, docs, parts, size = before + size, [], [], 0
        if docs:
            yield segment()

    schema = (
        "part long, before long, doc_ids array<long>, counts array<long>, checkpoints array<long>, payload binary"
    )
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Entropy-coded bits do not shrink further.
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(f"{path}/segments")
    files = (
        spark.read.parquet(f"{path}/segments")
        .groupBy("part")
        .agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    offsets.write.parquet(f"{path}/offsets")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document: ids before it in the store, and its own as 32-bit integers."""
    code = spark.read.parquet(f"{path}/code").collect()
    ids, lengths = np.array([r.id for r in code], np.int64), np.array([r.length for r in code], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = HuffmanCode(ids, lengths) if len(ids) else None
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["counts"])
                found = decoder.decode(row["payload"], np.array(row["checkpoints"]), int(ends[-1]))
                starts = ends - row["counts"]
                texts = [found[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["before"] + row["offset"], pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    offsets = spark.read.parquet(f"{path}/offsets")
    segments = spark.read.parquet(f"{path}/segments").join(F.broadcast(offsets), "part")
    return segments.mapInArrow(run, "doc_id long, start long, ids binary")


def store_documents(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode all texts, write them as a store under ``path`` and read them back.

    Returns ``doc_id, start, ids`` for each row.  Null and empty texts hold
    only the end id.  Rows that repeat an id lie side by side; an empty table
    gives an empty store.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    write_store(staged(encode_documents(texts, definition, end_id), "token-ids"), path)
    return read_store(docs.sparkSession, path)
