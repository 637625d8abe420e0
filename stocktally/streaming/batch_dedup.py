"""Exact transaction dedup of a stream's micro-batches as joins and aggregates.

A batch meets what earlier batches kept and that can still decide about a coming
message; the rows that are left go through the table form of the dedup.  What the
batch kept is handed to the next one as a small table, which the caller stores
together with the batch's other results.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.operators import dedup
from stocktally.settings import CounterSettings
from stocktally.streaming.dedup_state import key_text

KEY = "dedup_key"


class Memory(NamedTuple):
    """``held`` has one row (``dedup_key, kept_us``) for each kept row; ``newest_us`` is the newest arrival judged so far."""

    held: DataFrame | None = None
    newest_us: int | None = None


def _late_us(settings: CounterSettings) -> int:
    return int(settings.allowed_lateness.total_seconds() * 1_000_000)


def is_too_late(memory: Memory, settings: CounterSettings) -> Column:
    """Whether a row lies further behind the newest one of earlier batches than allowed."""
    if memory.newest_us is None or not settings.set_aside_late:
        return F.lit(False)
    return F.unix_micros("arrival_ts") < F.lit(memory.newest_us - _late_us(settings))


def first_memory(already_kept: DataFrame, settings: CounterSettings) -> Memory:
    """What an earlier run kept (the key columns and ``arrival_ts``), for the first batch."""
    kept = already_kept.select(key_text(settings.dedup_keys).alias(KEY), F.unix_micros("arrival_ts").alias("kept_us"))
    return still_needed(kept, kept.agg(F.max("kept_us")).first()[0], settings)


def still_needed(held: DataFrame, newest_us: int | None, settings: CounterSettings) -> Memory:
    """Leaves out kept rows that no message still allowed can lie within a horizon of."""
    if newest_us is None:
        return Memory(held, None)
    least = newest_us - _late_us(settings) - settings.horizon_us
    return Memory(held.where(F.col("kept_us") > F.lit(least)), newest_us)


def kept_of_batch(rows: DataFrame, memory: Memory, settings: CounterSettings, max_key_rows: int | None = None) -> DataFrame:
    """The rows of a batch that the dedup keeps; ``rows`` carry ``dedup_key``.

    A row within a horizon of a held one is a duplicate whatever else the batch
    holds, so only the others have to be compared with each other.
    """
    if memory.held is not None:
        held = memory.held.withColumnRenamed(KEY, "held_key")
        near = F.abs(F.unix_micros("arrival_ts") - F.col("kept_us")) < F.lit(settings.horizon_us)
        rows = rows.join(held, (F.col(KEY) == F.col("held_key")) & near, "left_anti")
    return dedup.txn_dedup(rows, [KEY], settings.horizon, settings.heavy_key_rows, max_key_rows)
