"""Ordered computations per key that stay distributed under key skew.

A running sum or a sessionization ordered within a key is naturally a window
partitioned by that key -- which puts a hot key (one branch sending a tenth of
all messages, one counter holding a large share of the movements) into a
single task.  These helpers split each key's timeline into time buckets
(``unit``, one minute by default):

1. a window partitioned by ``(key, bucket)`` does the ordered work inside a
   bucket;
2. a small per-``(key, bucket)`` aggregate, prefixed over the key's buckets
   (one row per active minute of the key), carries state across buckets.

Per-task work is then bounded by one key-minute, whatever the key's share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def running_sum(
    rows: DataFrame,
    key: str,
    value: str | list[str],
    order: tuple[str, ...] = ("arrival_ts", "seq"),
    time_col: str = "arrival_ts",
    out: str | list[str] = "running",
    unit: str = "minute",
) -> DataFrame:
    """Add running sums of ``value`` column(s) over the key's rows up to and
    including each row, in ``order``; one output column per value column."""
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    rows = rows.withColumn(_BUCKET, F.date_trunc(unit, F.col(time_col)))
    per_bucket = rows.groupBy(key, _BUCKET).agg(*[F.sum(v).alias(f"_ds{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key, _BUCKET, *[F.coalesce(F.sum(f"_ds{i}").over(before), F.lit(0)).alias(f"_off{i}") for i in range(len(values))]
    )
    within = Window.partitionBy(key, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[F.sum(v).over(within).alias(f"_in{i}") for i, v in enumerate(values)])
    rows = rows.join(offsets, [key, _BUCKET], "inner")
    for i, o in enumerate(outs):
        rows = rows.withColumn(o, (F.col(f"_off{i}") + F.col(f"_in{i}")).cast("bigint"))
    return rows.drop(_BUCKET, *[f"_in{i}" for i in range(len(values))], *[f"_off{i}" for i in range(len(values))])


def sessions(rows: DataFrame, key: str, gap_us: int, time_col: str = "arrival_ts") -> DataFrame:
    """Sessions per key: a new one starts when a row arrives more than the gap
    after the previous row (exactly the gap stays in the session).

    Rows in one stretch of time as long as the gap always share a session, so
    each stretch is first reduced to its ends and its number of rows; only
    these are put in order.

    Returns ``key, session_start, session_end, movements``.
    """
    stretch = F.floor(F.unix_micros(F.col(time_col)) / F.lit(max(gap_us, 1)))
    stretches = rows.groupBy(key, stretch.alias(_BUCKET)).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    in_order = Window.partitionBy(key).orderBy(_BUCKET)
    before = F.lag("_last").over(in_order)
    idle = F.unix_micros("_first") - F.unix_micros(before)
    starts = stretches.withColumn("_start", F.when(before.isNull() | (idle > F.lit(gap_us)), F.col("_first")))
    return (
        starts.withColumn("_session", F.max("_start").over(in_order))
        .groupBy(key, "_session")
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("session_end"),
            F.sum("_rows").alias("movements"),
        )
        .drop("_session")
    )
