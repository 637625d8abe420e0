"""Windowed aggregates over a stream of counted movements (the ledger).

Rows may come up to ``delay`` behind newer ones, as long as the counter job
accepts late messages; what it sets aside never reaches the ledger.  In append
mode a window is emitted once the watermark passes its end; in update mode
each batch re-emits the windows it changed, and a window's latest row equals
the table forms in :mod:`stocktally.plans.reports` (also for the last,
still open hour of a finished stream).  Window state is dropped once the
watermark passes the window, so state stays bounded.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _delay(d: timedelta) -> str:
    return f"{int(d.total_seconds())} seconds"


def hourly_net_movement_stream(ledger: DataFrame, delay: timedelta = timedelta(hours=6)) -> DataFrame:
    """Net movement per company in tumbling one-hour windows of arrival."""
    w = F.window("arrival_ts", "1 hour")
    return (
        ledger.withWatermark("arrival_ts", _delay(delay))
        .groupBy(w.alias("w"), "company")
        .agg(F.sum("value").cast("bigint").alias("net"), F.count(F.lit(1)).alias("movements"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "company", "net", "movements")
    )


def approx_distinct_transactions_hourly_stream(
    ledger: DataFrame, rsd: float = 0.01, delay: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Sketch estimate of distinct transactions per hour and company."""
    w = F.window("arrival_ts", "1 hour")
    return (
        ledger.withWatermark("arrival_ts", _delay(delay))
        .groupBy(w.alias("w"), "company")
        .agg(F.approx_count_distinct("transaction_id", rsd).cast("double").alias("approx_transactions"))
        .select(F.col("w.start").alias("hour"), "company", "approx_transactions")
    )
