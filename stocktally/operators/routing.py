"""Route enriched movements by company and keep one route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def company_route(enriched: DataFrame, route0_companies=("1", "2", "3")) -> DataFrame:
    """Add ``route``: 0 when the company text equals one of the list exactly, else 1.

    A logical split only: no repartitioning, both routes stay in place.
    """
    route = F.when(F.col("company").isin(list(route0_companies)), F.lit(0)).otherwise(F.lit(1))
    return enriched.withColumn("route", route.cast("int"))


def route_select(routed: DataFrame, n: int = 0) -> DataFrame:
    """Movements of route ``n`` (route 0 feeds the counters)."""
    return routed.where(F.col("route") == F.lit(n)).drop("route")
