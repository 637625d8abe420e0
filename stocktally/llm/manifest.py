"""A Merkle tree over the rows of a table, and the check of every row against its root.

The rows of each group form a tree of their own, and the roots of these trees
form one more.  Levels are built from the leaves up and stored as node rows that
name their parent.  A recursive query then climbs from the leaves to the root: it
hashes what a row reads now together with the stored siblings, level by level,
and the row is intact if the root comes out.

The eight leaves under one node share their way up, so they climb as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.llm.ordering import number_rows
from stocktally.llm.staging import staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_CLIMB = """
WITH RECURSIVE climb(run, at, folded, siblings) AS (
    SELECT id, id, folded, '' FROM {runs}
    UNION ALL
    SELECT run, parent, transform(folded, h -> sha2(concat(before, h, after), 256)), concat(siblings, before, after)
    FROM climb JOIN {nodes} ON at = id
)
SELECT run, folded, siblings FROM climb WHERE at = {top}
"""


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of values that are told apart by their lengths; null differs from empty text."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _level(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """Hash runs of consecutive nodes; the root of a finished tree stays as it is."""
    member = F.struct("place", "id", "digest", *carried)
    runs = nodes.groupBy("tree", "size", F.floor(F.col("place") / FAN_OUT).alias("run")).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    name = F.concat_ws("/", "tree", F.lit(level), "run")
    joined = F.sha2(F.array_join("members.digest", ""), 256)
    return staged(
        runs.select(
            "tree",
            F.col("run").alias("place"),
            F.ceil(F.col("size") / FAN_OUT).alias("size"),
            F.when(F.col("size") <= FAN_OUT, F.col("tree")).otherwise(name).alias("id"),
            F.when(F.col("size") == 1, F.col("members")[0]["digest"]).otherwise(joined).alias("digest"),
            (F.col("size") == 1).alias("alone"),
            "members",
        ),
        "merkle-level",
    )


def _others(members: str, place: Column | str) -> tuple[Column, Column]:
    """Joined digests of the members before and after a place."""
    digests = F.col(members)["digest"]
    return (
        F.array_join(F.slice(digests, 1, place), ""),
        F.array_join(F.slice(digests, place + 2, FAN_OUT), ""),
    )


def _grow(nodes: DataFrame, first: int) -> tuple[DataFrame, list[DataFrame]]:
    """Build levels until each tree has one node; return these, and all nodes with their siblings."""
    most, levels, level = nodes.agg(F.max("size")).first()[0] or 0, [], first
    while most > 1:
        runs = _level(nodes, level)
        before, after = _others("members", F.col("i"))
        levels.append(
            runs.where("not alone")
            .select("members", F.col("id").alias("parent"), F.posexplode("members").alias("i", "node"))
            .select("node.id", before.alias("before"), after.alias("after"), "parent")
        )
        nodes = runs.select("tree", "place", "size", "id", "digest")
        most, level = -(-most // FAN_OUT), level + 1
    return nodes, levels


def prove_rows(
    docs: DataFrame,
    found: dict[str, Column] | None = None,
    id_col: str = "doc_id",
    group_col: str = "lang",
    fields: tuple[str, ...] = FIELDS,
) -> DataFrame:
    """Build the tree of ``docs`` and check each row, as it reads now, against the root.

    ``found`` says what columns of ``fields`` read now, as expressions over
    ``docs``; without it, every row is intact.  Leaves of a group stand in the
    order of their ids, groups in the order of their bytes.

    Returns one row per input row: the id, ``leaf``, ``subroot`` (of its group),
    ``root``, ``siblings`` (the digests that prove the leaf, joined from left to
    right and upwards), ``folded_root`` and ``verified``.  Null values and null
    groups count as values of their own, null ids come first, and rows that
    repeat an id each have a leaf.  An empty table gives an empty result.
    Other columns are ignored.
    """
    spark, found = docs.sparkSession, found or {}
    # Nulls sort before all groups, and no tree is called like the one above them.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(
        F.col(id_col).alias("key"),
        tree.alias("tree"),
        row_digest([F.col(name) for name in fields]).alias("digest"),
        row_digest([found.get(name, F.col(name)) for name in fields]).alias("found"),
    )
    leaves = number_rows(leaves, "tree", ["key", "digest"]).withColumn("id", F.lit(""))
    runs = _level(leaves, 1, "key", "found")
    subroots, levels = _grow(runs.select("tree", "place", "size", "id", "digest"), 2)
    subroots = staged(subroots.select(F.col("tree").alias("id"), "digest"), "merkle-subroots")
    above = number_rows(subroots.withColumn("tree", F.lit("*")), "tree", ["id"])
    top, upper = _grow(above, 1)
    top = top.select("id", "digest").first() or ("", "")

    nodes = spark.createDataFrame([], "id string, before string, after string, parent string")
    for level in levels + upper:
        nodes = nodes.union(level)
    folded = F.transform(
        "members",
        lambda m, i: F.when(F.col("alone"), m["found"]).otherwise(
            F.sha2(F.concat(_others("members", i)[0], m["found"], _others("members", i)[1]), 256)
        ),
    )
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        climbed = staged(
            spark.sql(
                _CLIMB, runs=runs.select("id", folded.alias("folded")), nodes=staged(nodes, "merkle-nodes"), top=top[0]
            ),
            "merkle-climb",
        )
    finally:
        spark.conf.set(_ROW_LIMIT, limit)

    before, after = _others("members", F.col("i"))
    return (
        runs.join(climbed, runs["id"] == climbed["run"])
        .join(subroots.select(F.col("id").alias("tree"), F.col("digest").alias("subroot")), "tree")
        .select("*", F.posexplode("members").alias("i", "row"))
        .select(
            F.col("row.key").alias(id_col),
            F.col("row.digest").alias("leaf"),
            "subroot",
            F.lit(top[1]).alias("root"),
            F.concat(before, after, "siblings").alias("siblings"),
            F.get("folded", "i").alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
