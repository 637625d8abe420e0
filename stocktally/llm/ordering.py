"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktally.llm.staging import staged


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, a row's number from 0 within its group, and ``size``, the rows of the group.

    Rows are sorted by ranges, so a group may span many tasks; only the counts
    of each range meet in a window.  ``group`` must not be null.  Rows that
    tie in every column of ``order`` are numbered in any order.
    """
    rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The upper bits number the range, the lower 33 the row in it.
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("row", 33)
    ranges = rows.groupBy(group, part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    starts = ranges.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return (
        rows.withColumn("part", part)
        .join(starts, [group, "part"])
        .withColumn("place", F.col("row") + F.col("shift"))
        .drop("row", "part", "shift")
    )
