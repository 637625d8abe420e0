"""Sums of 64-bit integers that never wrap and do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST, MOST = -(2**63), 2**63 - 1


def wide(value: Column) -> Column:
    """A 64-bit integer with room to add any number of others."""
    return value.cast("decimal(38,0)")


def as_bigint(total: Column) -> Column:
    """A wide total as a 64-bit integer; fails the job if it does not fit."""
    too_large = F.raise_error(F.concat(F.lit("total outside the 64-bit range: "), total.cast("string")))
    fits = total.isNull() | total.between(F.lit(LEAST).cast("decimal(38,0)"), F.lit(MOST).cast("decimal(38,0)"))
    return F.when(fits, total.cast("bigint")).otherwise(too_large.cast("bigint"))


def exact_sum(value: Column) -> Column:
    """Sum of 64-bit integers: partial sums may pass the range, the total may not."""
    return as_bigint(F.sum(wide(value)))
