"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _share(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)


def per_label(rows: DataFrame, key: str, label: str, size: int, seed: int = 0) -> tuple[DataFrame, dict]:
    """About ``size`` rows of each label, chosen by a hash of the key, and the count of every label.

    Labels with fewer rows are taken whole; rows without a label are left out.
    The number of labels must be small.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == value) & (_share(F.col(key), seed) < size / count))
    return rows.where(chosen), counts
