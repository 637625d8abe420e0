"""Counter keys, the signed sum per key, store merge and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.functions.envelope import bigint_text
from stocktally.functions.totals import as_bigint, exact_sum, wide


def key_column(separator: str = "|") -> F.Column:
    """``branch|company|sku`` with no escaping or trimming."""
    sep = F.lit(separator)
    return F.concat(F.col("branch"), sep, F.col("company"), sep, F.col("sku"))


def with_delta(route0: DataFrame, separator: str = "|") -> DataFrame:
    """Route 0 movements with ``counter_key`` and ``delta`` (null = bad value)."""
    return route0.withColumn("counter_key", key_column(separator)).withColumn(
        "delta", bigint_text(F.col("value"))
    )


def counter_key(route0: DataFrame, separator: str = "|") -> DataFrame:
    """Movements with a 64-bit integer value, as ``(seq, counter_key, delta)``."""
    return (
        with_delta(route0, separator)
        .where(F.col("delta").isNotNull())
        .select("seq", "counter_key", "delta")
    )


def bad_value_rows(route0: DataFrame, separator: str = "|") -> DataFrame:
    """Route 0 movements whose value is not a 64-bit integer text."""
    return (
        with_delta(route0, separator)
        .where(F.col("delta").isNull())
        .select("seq", "counter_key", "value")
    )


def outcome_column(route0_companies: tuple[str, ...] | list[str]) -> F.Column:
    """What becomes of a deduplicated movement joined with its company (null: unknown branch)."""
    return (
        F.when(F.col("company").isNull(), "unknown_branch")
        .when(~F.col("company").isin(list(route0_companies)), "route_1")
        .when(bigint_text(F.col("value")).isNull(), "bad_value")
        .otherwise("counted")
    )


def stock_counter(deltas: DataFrame, value: str = "delta") -> DataFrame:
    """Signed sum per key; keys that cancel stay at 0.

    A total outside the 64-bit range fails the job in any mode and any row
    order; partial sums may pass the range.
    The aggregate is partial (map-side) first, so a hot key costs one
    record per task before the shuffle.
    """
    return deltas.groupBy("counter_key").agg(exact_sum(F.col(value)).alias("total"))


def merge_store(store: DataFrame, deltas: DataFrame) -> DataFrame:
    """Store totals after adding per-key deltas.

    ``store``: ``counter_key, total, updated_ts``; ``deltas``: ``counter_key,
    delta, last_arrival``.  A pure function of its inputs, so running it
    twice with the same deltas gives the same store.
    """
    joined = store.join(deltas, "counter_key", "full")
    return joined.select(
        "counter_key",
        as_bigint(
            wide(F.coalesce(F.col("total"), F.lit(0))) + wide(F.coalesce(F.col("delta"), F.lit(0)))
        ).alias("total"),
        F.coalesce(F.col("last_arrival"), F.col("updated_ts")).alias("updated_ts"),
    )


def lookup(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Each request with the total of the key equal to it, else null."""
    return requests.join(store.select("counter_key", "total"), "counter_key", "left")
