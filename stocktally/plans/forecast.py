"""Daily net movement forecast per counter key.

The model is a shrunk per-key mean: ``forecast = alpha[c] * mean daily net``
over the training days, where ``c`` is the key's activity class (on how many
training days it moved).  Each class's ``alpha`` is the least-squares fit of a
held-out window at the end of the training period to the means of the days
before it, so a forecast is the expected net and not the most frequent one,
which is zero for counters that rest on most days.  It is then applied to the
means of the whole training period.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def activity_class(active_days: F.Column, days: int) -> F.Column:
    """0: moved on at most a quarter of the days; 1: up to half; 2: more."""
    share = active_days / F.lit(days)
    return F.when(share <= 0.25, 0).when(share <= 0.5, 1).otherwise(2)


def _key_means(daily: DataFrame, start: date, days: int) -> DataFrame:
    end = start + timedelta(days=days)
    window = daily.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))
    return window.groupBy("counter_key").agg(
        (F.sum("net") / F.lit(days)).alias("_mean"),
        activity_class(F.countDistinct("day"), days).alias("_class"),
    )


def _grid(keys: DataFrame, first_day: date, n_days: int) -> DataFrame:
    days = F.array(*[F.lit(first_day + timedelta(days=i)) for i in range(n_days)])
    return keys.select("*", F.explode(days).alias("day"))


def fit_alphas(daily: DataFrame, start: date, train_days: int, holdout_days: int) -> dict[int, float]:
    """Best shrink per activity class on the held-out days (a handful of numbers)."""
    fit_days = train_days - holdout_days
    means = _key_means(daily, start, fit_days)
    rows = _grid(means, start + timedelta(days=fit_days), holdout_days).join(
        daily.select("counter_key", "day", "net"), ["counter_key", "day"], "left"
    )
    actual = F.coalesce(F.col("net"), F.lit(0))
    fitted = rows.groupBy("_class").agg(
        F.try_divide(F.sum(actual * F.col("_mean")), F.sum(F.col("_mean") * F.col("_mean"))).alias("alpha")
    )
    return {r["_class"]: min(1.0, max(0.0, r["alpha"] or 0.0)) for r in fitted.collect()}


def daily_movement_forecast(
    daily: DataFrame, start: date, train_days: int = 12, horizon_days: int = 2, holdout_days: int = 2
) -> DataFrame:
    """One forecast row per (counter_key, day) for the days after training."""
    alphas = fit_alphas(daily, start, train_days, holdout_days)
    alpha = F.lit(0.0)
    for cls, a in sorted(alphas.items()):
        alpha = F.when(F.col("_class") == F.lit(cls), F.lit(a)).otherwise(alpha)
    means = _key_means(daily, start, train_days)
    out = _grid(means, start + timedelta(days=train_days), horizon_days)
    return out.select("counter_key", "day", (alpha * F.col("_mean")).cast("double").alias("forecast"))
