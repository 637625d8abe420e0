"""Byte-level BPE in which every distinct word of the corpus is encoded once.

1. Texts are cut into pre-tokens.  A block of documents keeps its distinct
   pre-tokens once and, for each document, their positions as numbers.
2. The distinct pre-tokens of all blocks meet by hash, are encoded once each,
   and their ids travel back to the blocks.
3. Each block puts the ids in the order of the positions, and decodes them
   through the table of token bytes.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.llm.pieces import PATTERN, PieceValues
from stocktally.llm.staging import staged_by

# Characters of text in one block; it bounds a task's memory.
BLOCK_CHARS = 40_000_000
# Words of a block travel in this many bundles at least, and in as many as a shuffle has partitions.
LEAST_BUNDLES = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (``base64 id`` on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _positions(words: _Numbered) -> PieceValues:
    """Word numbers of text pieces as 32-bit integers."""
    split = regex.compile(PATTERN).findall
    return PieceValues(lambda piece: array("I", map(words.__getitem__, split(piece))).tobytes())


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit integers with their bytes of equal rank side by side, which compresses better."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _pack(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(_planes(numbers))


def _unpack(packed: bytes) -> np.ndarray:
    return _numbers(zstandard.ZstdDecompressor().decompress(packed))


def _pack_words(words: list[bytes]) -> bytes:
    """One compressed value for a list of words, none of which is empty."""
    lengths = np.array(list(map(len, words)), "<u4")
    size = np.array([len(words)], "<u4").tobytes()
    return zstandard.ZstdCompressor(level=3).compress(size + _planes(lengths) + b"".join(words))


def _cut_up(joined: bytes, lengths: np.ndarray) -> list[bytes]:
    ends = np.cumsum(lengths).tolist()
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def _unpack_words(packed: bytes) -> list[bytes]:
    data = zstandard.ZstdDecompressor().decompress(packed)
    start = 4 + 4 * int(np.frombuffer(data, "<u4", 1)[0])
    return _cut_up(data[start:], _numbers(data[4:start]))


def _pack_ids(ids: list[bytes]) -> bytes:
    """One compressed value for the 32-bit ids of several words."""
    lengths = np.array([len(ids), *map(len, ids)], "<u4")
    return _pack(np.concatenate([lengths, np.frombuffer(b"".join(ids), "<u4")]))


def _unpack_ids(packed: bytes) -> list[bytes]:
    numbers = _unpack(packed)
    start = 1 + int(numbers[0])
    return _cut_up(numbers[start:].tobytes(), numbers[1:start])


def _bundle_type(bundle_count: int) -> np.dtype:
    return np.min_scalar_type(bundle_count - 1)


BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, counts array<long>, positions binary, dealt binary, words array<binary>"
)


def _cut(bundle_count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: word positions, and the distinct words in bundles by hash."""
    block = TaskContext.get().partitionId() << 32
    ids, counts, positions, chars = [], [], [], 0
    words = _Numbered()
    pieces = _positions(words)

    def finished() -> pa.RecordBatch:
        # Frequent words get small numbers, which compress better.
        numbers = np.frombuffer(b"".join(positions), "<u4")
        order = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[order] = np.arange(len(words), dtype=np.uint32)
        spelled = list(words)
        encoded = [spelled[i].encode() for i in order.tolist()]
        dealt = np.array([zlib.crc32(word) % bundle_count for word in encoded], _bundle_type(bundle_count))
        bundles: list[list[bytes]] = [[] for _ in range(bundle_count)]
        for word, bundle in zip(encoded, dealt.tolist()):
            bundles[bundle].append(word)
        return pa.record_batch(
            [
                pa.array([block], pa.int64()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([counts], pa.list_(pa.int64())),
                pa.array([_pack(rank[numbers])], pa.binary()),
                pa.array([dealt.tobytes()], pa.binary()),
                pa.array([[_pack_words(b) for b in bundles]], pa.list_(pa.binary())),
            ],
            names=["block", "doc_ids", "counts", "positions", "dealt", "words"],
        )

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            numbers = pieces.of(text or "")
            ids.append(doc_id)
            counts.append(len(numbers) // 4)
            positions.append(numbers)
            chars += len(text or "")
            if chars >= BLOCK_CHARS:
                yield finished()
                block += 1
                ids, counts, positions, chars = [], [], [], 0
                words = _Numbered()
                pieces = _positions(words)
    if ids:
        yield finished()


def _word_encoder(ranks: dict[bytes, int]):
    """Encodes the words of each bundle, every distinct word once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        bundle, known = None, {}
        for batch in batches:
            out = []
            for number, words in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if number != bundle:
                    bundle, known = number, {}
                words = _unpack_words(words)
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                out.append(_pack_ids([known[word] for word in words]))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(out, pa.binary())],
                names=["block", "bundle", "ids"],
            )

    return run


def _assembler(token_bytes: list[bytes], bundle_count: int):
    """Puts the ids of a block's words in order and decodes them."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(right.column("bundle").to_numpy())
        bundles = right.column("ids").to_pylist()
        bundles = [iter(_unpack_ids(bundles[i])) for i in order]
        row = left.to_pylist()[0]
        # Words were dealt to bundles in the order of their numbers.
        ids = [next(bundles[b]) for b in np.frombuffer(row["dealt"], _bundle_type(bundle_count)).tolist()]
        positions = _unpack(row["positions"])
        out: dict[str, list] = {"doc_id": row["doc_ids"], "ids": [], "decoded": []}
        start = 0
        for count in row["counts"]:
            encoded = b"".join(map(ids.__getitem__, positions[start : start + count].tolist()))
            start += count
            out["ids"].append(encoded)
            tokens = np.frombuffer(encoded, "<u4").tolist()
            out["decoded"].append(b"".join(map(token_bytes.__getitem__, tokens)))
        return pa.table(out)

    return run


def encode_and_decode(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of each text, and the bytes that they decode to.

    Returns one row per input row: the id, ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded``.  Special tokens are ordinary text.  Null
    and empty texts have no ids.  Rows that repeat an id each have their own
    result; other columns are ignored.
    """
    ranks = read_ranks(ranks_path)
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        token_bytes[rank] = token
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    bundle_count = max(LEAST_BUNDLES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Laid out by block, so that the positions stay where they are and only the ids travel.
    blocks = staged_by(texts.mapInArrow(partial(_cut, bundle_count), BLOCK_SCHEMA), "block", "word-positions")
    encoded = (
        blocks.select("block", F.posexplode("words").alias("bundle", "words"))
        .repartition("bundle")
        .sortWithinPartitions("bundle")
        .mapInArrow(_word_encoder(ranks), "block long, bundle int, ids binary")
    )
    return (
        blocks.drop("words")
        .groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(_assembler(token_bytes, bundle_count), "doc_id long, ids binary, decoded binary")
        .withColumnRenamed("doc_id", id_col)
    )
