"""Movement outliers against the usual size of movements.

The model learns a robust centre and spread: the median movement and the
median absolute deviation (MAD), both from mergeable percentile sketches
(``percentile_approx``), so a hot branch costs one sketch per task, not one
gathered group.  Most branches move a SKU only a few times, so it is learned at
three levels, and each movement is judged by the closest with enough history:
its branch and SKU, its SKU in all branches, or its branch.  A movement is
flagged when its distance from the median exceeds ``k`` spreads, with the
spread floored at one unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# From the closest to the widest.
LEVELS = {"branch_sku": ("branch", "sku"), "sku": ("sku",), "branch": ("branch",)}


def fit(ledger: DataFrame, keys: tuple[str, ...], accuracy: int = 10_000) -> DataFrame:
    """``*keys, history, typical_value, typical_spread`` of one level."""
    centre = ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("history"),
        F.percentile_approx("value", 0.5, accuracy).alias("typical_value"),
    )
    deviation = ledger.join(centre, list(keys)).select(
        *keys, F.abs(F.col("value") - F.col("typical_value")).alias("deviation")
    )
    spread = deviation.groupBy(*keys).agg(F.percentile_approx("deviation", 0.5, accuracy).alias("typical_spread"))
    return centre.join(spread, list(keys))


def judged_movements(ledger: DataFrame, min_history: int = 5) -> DataFrame:
    """Every movement with the usual size that applies to it and its ``score``.

    ``min_history`` is how many movements a level needs to be trusted; the
    branch is used however few it has.
    """
    usual = []
    for level, keys in LEVELS.items():
        model = F.struct(F.lit(level).alias("level"), "history", "typical_value", "typical_spread")
        ledger = ledger.join(fit(ledger, keys).select(*keys, model.alias(f"by_{level}")), list(keys), "left")
        usual.append(F.when(F.col(f"by_{level}.history") >= min_history, F.col(f"by_{level}")))
    judged = ledger.withColumn("usual", F.coalesce(*usual, "by_branch")).select(
        "seq", "counter_key", "branch", "sku", "value", "usual.*"
    )
    distance = F.abs(F.col("value") - F.col("typical_value"))
    return judged.withColumn("score", (distance / F.greatest("typical_spread", F.lit(1))).cast("double"))


def movement_outliers(ledger: DataFrame, k: float = 6.0, min_history: int = 5) -> DataFrame:
    """Movements more than ``k`` spreads from their usual size."""
    return judged_movements(ledger, min_history).where(F.col("score") > k)
