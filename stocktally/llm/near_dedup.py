"""Near-duplicate groups by MinHash over five-word shingles.

1. Every text gets universal-hash minima, banded into keys; texts with the
   same shingle set form one class, represented by its smallest id.
2. Classes that share a band key are linked to the key's smallest class, and
   connected components of those links give candidate families.
3. Within a family, signatures rule out most pairs and full shingle sets
   confirm the rest.  Families are cut into blocks of bounded size, so no task
   holds a whole large family; only links that connect something are emitted.
4. Connected components of the confirmed links are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.llm.components import connected_components
from stocktally.llm.exact_dedup import one_of_each
from stocktally.llm.shingles import minima, mix, shingle_sets
from stocktally.llm.staging import staged


@dataclass(frozen=True)
class NearSettings:
    """Parameters of the search.

    With 32 bands of 4 minima a pair at similarity 0.75 is missed once in
    200,000 pairs.  A signature of 128 minima estimates similarity to within
    0.04, so pairs estimated below ``estimate`` lie under the threshold.
    Changing ``block`` or ``hubs`` changes the cost, not the result.
    """

    percent: int = 75
    bands: int = 32
    rows: int = 4
    estimate: float = 0.5
    block: int = 128
    hubs: int = 32


DEFAULT = NearSettings()


def _as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _signed(*values: np.ndarray) -> list:
    return [v.view(np.int64) for v in values]


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    rows = signature.reshape(bands, -1).astype(np.uint64)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def signatures(docs: DataFrame, settings: NearSettings = DEFAULT) -> DataFrame:
    """``doc_id, n_shingles, set_sum, set_xor, bands`` of each row of ``doc_id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(_as_bytes(batch.column(1)))
            sums = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            xors = np.array([np.bitwise_xor.reduce(mix(s)) if len(s) else 0 for s in sets], np.uint64)
            keys = [
                _band_keys(minima(s, settings.bands * settings.rows), settings.bands) if len(s) else []
                for s in sets
            ]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(v) for v in _signed(sums, xors)),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands"],
            )

    schema = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>"
    return docs.mapInArrow(run, schema)


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the pairwise intersections."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[column] > 1
    owner, (_, column) = owner[common], np.unique(column[common], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((n, n), np.float64)
    width = 8192
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        held = np.zeros((n, width), np.float32)
        held[owner[part], column[part] - low] = 1
        counts += held @ held.T
    return counts


def block_links(
    ids: list[int], texts: list[bytes], settings: NearSettings
) -> list[tuple[int, int]]:
    """Links that connect each group of similar texts of one block to its smallest id."""
    sets = shingle_sets(texts)
    signed = np.array([minima(s, settings.bands * settings.rows) for s in sets])
    agree = np.array([(signed == row).mean(axis=1) for row in signed])
    np.fill_diagonal(agree, 0)
    alive = np.flatnonzero((agree >= settings.estimate).any(axis=1))
    if not len(alive):
        return []
    sizes = np.array([len(sets[i]) for i in alive])
    shared = _shared_counts([sets[i] for i in alive])
    similar = 100 * shared >= settings.percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(similar, True)
    own = np.array([ids[i] for i in alive])
    label = own
    while True:
        lower = np.where(similar, label, np.iinfo(np.int64).max).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    return [(int(a), int(b)) for a, b in zip(own, label) if a != b]


def _links_within(blocks: DataFrame, settings: NearSettings) -> DataFrame:
    """Confirmed links between texts that share a block (``family, part, doc_id, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts = None, [], []

        def found() -> pa.RecordBatch:
            links = block_links(ids, texts, settings) if len(ids) > 1 else []
            ends = [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)]
            return pa.record_batch(ends, names=["left", "right"])

        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(3)), _as_bytes(batch.column(3)))
            for family, part, doc_id, text in rows:
                if (family, part) != key:
                    yield found()
                    key, ids, texts = (family, part), [], []
                ids.append(doc_id)
                texts.append(text)
        yield found()

    dealt = blocks.select("family", "part", "doc_id", "text").repartition("family", "part")
    return dealt.sortWithinPartitions("family", "part").mapInArrow(run, "left long, right long")


def _numbers(upto: str) -> F.Column:
    return F.explode(F.expr(f"sequence(0L, {upto} - 1)"))


def _confirmed_links(docs: DataFrame, families: DataFrame, settings: NearSettings) -> DataFrame:
    """Links between similar texts of one family, enough to connect every group."""
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    # Families grow with the corpus, so they are shuffled like the texts, never broadcast.
    members = staged(
        docs.join(families.join(sizes, "family").hint("merge"), "doc_id")
        .withColumn("parts", F.ceil(F.col("size") / settings.block))
        .withColumn("home", F.expr("pmod(xxhash64(doc_id), parts)")),
        "family-texts",
    )
    large = members.where("parts > 1")
    # Some members of a large family join every block, which ties the blocks together.
    hubs = large.where(f"pmod(xxhash64(doc_id, 1), size) < {settings.hubs}")
    blocks = members.withColumn("part", F.col("home")).unionByName(
        hubs.withColumn("part", _numbers("parts")).where("part <> home")
    )
    links = staged(_links_within(blocks, settings), "similar-texts")
    if large.isEmpty():
        return links
    # What the first pass left outside a family's largest group meets every other block.
    groups = connected_components(links, "left", "right").withColumnRenamed("node", "doc_id")
    placed = staged(
        large.select("doc_id", "family", "parts", "home")
        .join(groups, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id")),
        "family-groups",
    )
    main = (
        placed.groupBy("family", "component").agg(F.count("*").alias("n"))
        .groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    )
    strays = placed.join(main, "family").where("component <> main").select("family", "doc_id")
    rounds = strays.groupBy("family").agg(F.ceil(F.count("*") / settings.block).alias("rounds"))
    large = large.join(rounds, "family")
    at_home = large.withColumn("round", _numbers("rounds"))
    visiting = (
        large.join(strays, ["family", "doc_id"], "left_semi")
        .withColumn("round", F.expr("pmod(xxhash64(doc_id, 2), rounds)"))
        .withColumn("away", _numbers("parts"))
        .where("away <> home")
        .withColumn("home", F.col("away"))
        .drop("away")
    )
    blocks = at_home.unionByName(visiting).withColumn("part", F.expr("home * rounds + round"))
    return links.union(staged(_links_within(blocks, settings), "similar-texts"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    settings: NearSettings = DEFAULT,
) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (smallest id reachable over links) and ``kept`` (the row with that id).
    Null, empty and wordless texts have no shingles and stay alone.  Equal
    texts always share a group; rows that repeat an id share its outcome; rows
    without an id are not grouped and stay.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = staged(signatures(docs, settings), "shingle-sets")
    key = ["n_shingles", "set_sum", "set_xor"]
    worded = F.expr("n_shingles > 0 and doc_id is not null")
    classes = sets.where(worded).groupBy(*key).agg(
        F.min(F.struct("doc_id", "bands")).alias("first")
    )
    classes = staged(classes.select(*key, "first.*"), "text-classes")

    bands = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
    candidates = bands.join(shared.where("n > 1"), "band").where("doc_id <> hub")
    families = connected_components(candidates.select("doc_id", "hub").distinct(), "doc_id", "hub")
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    links = _confirmed_links(docs, families, settings)
    groups = connected_components(links, "left", "right").withColumnRenamed("node", "doc_id")
    labelled = classes.select(*key, "doc_id").join(groups, "doc_id", "left")
    labelled = labelled.select(*key, F.coalesce("component", "doc_id").alias("component_id"))
    grouped = sets.where(worded).join(labelled, key)
    alone = sets.where(~F.coalesce(worded, F.lit(False))).withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return grouped.select(*columns).union(alone.select(*columns)).select(
        F.col("doc_id").alias(id_col),
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group; columns unchanged.

    Of rows that repeat an id and a text, one stays.  Rows without an id, and
    texts without words, have no near-duplicates.
    """
    judged = staged(
        near_duplicates(docs, id_col, text_col)
        .where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("repeated_id"))
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("copies"))
        .where("not kept or copies > 1"),
        "near-copies",
    )
    dropped = judged.where("not kept")
    left = docs.join(dropped, docs[id_col] == dropped["repeated_id"], "left_anti")
    return one_of_each(left, judged.where("kept").select("repeated_id"), id_col, text_col)
