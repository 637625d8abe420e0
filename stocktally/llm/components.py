"""Connected components of a table of links by alternating large-star and small-star.

Each round is a pair of aggregates and joins over the links, so a component
may be of any size; the rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.llm.staging import staged


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """``node, other, least``: ``least`` is the smallest of a node's neighbours and itself."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("least", "node"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        _with_least_neighbour(both)
        .where("other > node")
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links point downwards."""
    starred = _with_least_neighbour(links)
    return (
        starred.select(F.col("other").alias("node"), F.col("least").alias("other"))
        .union(starred.select("node", F.col("least").alias("other")))
        .where("node <> other")
        .distinct()
    )


def _fingerprint(links: DataFrame):
    return links.agg(
        F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
    ).first()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``left`` and ``right`` name the two columns of a link, of one type with an
    order (numbers or text).  Returns ``node, component`` for each node that
    has a link to another node.  Links with a null end, links of a node to
    itself and repeated links change nothing; without links the result is empty.
    """
    current = staged(
        links.select(
            F.greatest(left, right).alias("node"), F.least(left, right).alias("other")
        )
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct(),
        "links",
    )
    before = _fingerprint(current)
    while True:
        current = staged(_small_star(_large_star(current)), "links")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component"))
    return current.select("node", F.col("other").alias("component")).union(roots.distinct())
