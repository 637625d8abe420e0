"""How many ids the streaming dedup holds, hour by hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def ids_held_by_hour(kept: DataFrame, movements: DataFrame, horizon: timedelta = timedelta(hours=10)) -> DataFrame:
    """``hour, ids_held``: the most keys held at any instant of each UTC hour.

    A key is held for one horizon from each of its ``kept`` rows, the last
    instant excluded.  Hours run from the first arrival in ``movements`` to the
    last, without gaps.  Starts and ends are added up per instant, and each hour
    is swept by itself from the number of keys that the hours before left open,
    so no task sees more than the instants of one hour.
    """
    h_us = int(horizon.total_seconds() * 1_000_000)
    start = F.unix_micros("arrival_ts")
    changes = (
        kept.select(F.explode(F.array(
            F.struct(start.alias("at"), F.lit(1).alias("change")),
            F.struct((start + h_us).alias("at"), F.lit(-1).alias("change")),
        )).alias("e"))
        .groupBy("e.at")
        # An id kept again at the end of its horizon is held without a break.
        .agg(F.sum("e.change").alias("change"))
        .withColumn("hour", F.expr(f"at div {_HOUR}"))
    )
    within = Window.partitionBy("hour").orderBy("at")
    swept = changes.withColumn("held", F.sum("change").over(within))
    hours = swept.groupBy("hour").agg(
        F.sum("change").alias("net"),
        F.max("held").alias("most"),
        (F.min("at") == F.col("hour") * _HOUR).alias("changes_at_start"),
    )
    span = movements.agg(F.min(start).alias("a"), F.max(start).alias("b"))
    wanted = span.select(F.explode(F.sequence(F.expr(f"a div {_HOUR}"), F.expr(f"b div {_HOUR}"))).alias("hour"))
    # One row for each hour of the span from here on.
    before = F.coalesce(F.sum("net").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    most = F.when(F.col("changes_at_start"), F.col("most")).otherwise(F.greatest("most", F.lit(0)))
    return (
        wanted.join(hours, "hour", "left")
        .select("hour", (before + F.coalesce(most, F.lit(0))).alias("ids_held"))
        .select(F.timestamp_micros(F.col("hour") * _HOUR).alias("hour"), "ids_held")
    )
