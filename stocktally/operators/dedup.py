"""Transaction dedup with a fixed horizon measured from the kept row.

Rules: group rows by the key texts, order each group by ``(arrival_ts,
seq)``, keep the first row, then keep each later row whose ``arrival_ts`` is
at least ``horizon`` after the last *kept* row.  Duplicates never extend the
horizon, and a row exactly ``horizon`` later is kept.

Why this is not ``dropDuplicates`` or a window: the decision for a row
depends on the last kept row, a fold that no built-in window expresses.  The
table form is planned in three tiers so that no group is ever gathered
without a bound:

1. A per-key hash aggregate (partial, map-side combined, so a hot key costs
   one small record per task) finds each key's first row and whether all its
   rows fall within one horizon of it; then only that first row goes on.
   Almost every key is of this kind.
2. Keys with at most ``heavy_key_rows`` rows are folded inside the JVM
   (``collect_list``, ``array_sort``, ``aggregate``); only kept rows are
   appended, so the fold is linear.
3. Keys with more rows (placeholder ids shared by many rows) are never
   gathered.  Every time of such a key points to the next time that would be
   kept after it; joining these pointers with themselves doubles their reach,
   so all kept rows are found in a logarithmic number of joins over rows that
   are spread by key *and* time.

``dedup_outcomes`` labels every row with the kept row that decides it, using
time buckets one horizon wide: each holds at most one kept row per key, and
the deciding one lies in the row's bucket or the one before, so the lookup is
an equi-join that matches at most two rows.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktally.settings import stage

_T = "_t_us"
_B = "_bucket"
# Heavy keys up to this many are broadcast; more are joined by Spark's own choice.
BROADCAST_KEYS = 100_000


def _horizon_us(horizon: timedelta) -> int:
    return int(horizon.total_seconds() * 1_000_000)


def _with_time(rows: DataFrame, h_us: int) -> DataFrame:
    t = F.unix_micros(F.col("arrival_ts"))
    return rows.withColumn(_T, t).withColumn(_B, F.floor(t / F.lit(h_us)).cast("long"))


def keep_positions(t_us: np.ndarray, h_us: int) -> np.ndarray:
    """Indices kept by the fold over rows sorted by (time, seq)."""
    n = len(t_us)
    out = []
    i = 0
    while i < n:
        out.append(i)
        i = int(np.searchsorted(t_us, t_us[i] + h_us, side="left"))
    return np.asarray(out, dtype=np.int64)


# (time, seq) packed into one decimal so that "first row" is a plain ``min``,
# which Spark aggregates by hash (a struct minimum would force a sort).
_SHIFT = "100000000000000000000"  # 10^20 > seq + 2^63
_SEQ_OFFSET = "9223372036854775808"  # 2^63, keeps the seq part non-negative


def _packed() -> F.Column:
    shift = F.lit(_SHIFT).cast("decimal(21,0)")
    seq = F.col("seq").cast("decimal(20,0)") + F.lit(_SEQ_OFFSET).cast("decimal(20,0)")
    return F.col(_T).cast("decimal(17,0)") * shift + seq


def _summary(rows: DataFrame, keys: list[str], h_us: int) -> DataFrame:
    """Per key: row count, first row's seq, and whether all rows fall within
    one horizon of the first (then only the first row is kept)."""
    shift = F.lit(_SHIFT).cast("decimal(21,0)")
    first_seq = (F.pmod(F.col("_first"), shift) - F.lit(_SEQ_OFFSET).cast("decimal(20,0)")).cast("long")
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(_packed()).alias("_first"),
            F.min(_T).alias("_first_t"),
            F.max(_T).alias("_last"),
        )
        .select(
            *keys,
            "_n",
            first_seq.alias("_first_seq"),
            (F.col("_last") < F.col("_first_t") + F.lit(h_us)).alias("_single"),
        )
    )


def _next_times(times: DataFrame, keys: list[str], h_us: int) -> DataFrame:
    """``keys, _t_us, _next``: the key's first time at least one horizon later, where there is one."""
    points = times.select(*keys, F.col(_T).alias("_at"), F.col(_T).alias("_target"), F.lit(None).cast("long").alias("_from"))
    points = points.unionByName(
        times.select(*keys, (F.col(_T) + F.lit(h_us)).alias("_at"), F.lit(None).cast("long").alias("_target"), F.col(_T).alias("_from"))
    ).withColumn("_minute", F.floor(F.col("_at") / F.lit(60_000_000)))
    # Look ahead inside the minute first, then to the next minute that holds a row.
    backwards = Window.partitionBy(*keys, "_minute").orderBy(F.col("_at").desc())
    inside = points.withColumn("_inside", F.min("_target").over(backwards.rangeBetween(Window.unboundedPreceding, 0)))
    minutes = points.groupBy(*keys, "_minute").agg(F.min("_target").alias("_first"))
    later = Window.partitionBy(*keys).orderBy(F.col("_minute").desc()).rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(*keys, "_minute", F.min("_first").over(later).alias("_later"))
    return (
        inside.where(F.col("_from").isNotNull())
        .join(minutes, [*keys, "_minute"])
        .select(*keys, F.col("_from").alias(_T), F.coalesce("_inside", "_later").alias("_next"))
        .where(F.col("_next").isNotNull())
    )


def _kept_of_heavy(rows: DataFrame, keys: list[str], cols: list[str], h_us: int) -> DataFrame:
    """Kept rows of heavy keys, whose rows are given with ``_t_us``.

    ``reached`` holds the first 2^n kept times of each key and ``jumps`` leads
    from each time over 2^n kept ones, so each step doubles both.
    """
    times = stage(rows.select(*keys, _T).distinct(), "dedup-heavy-times")
    reached = stage(times.groupBy(*keys).agg(F.min(_T).alias(_T)), "dedup-heavy-kept")
    jumps = stage(_next_times(times, keys, h_us), "dedup-heavy-jumps")
    while True:
        more = stage(
            reached.join(jumps, [*keys, _T]).select(*keys, F.col("_next").alias(_T)), "dedup-heavy-kept"
        )
        if more.isEmpty():
            break
        reached = reached.unionByName(more)
        onward = jumps.select(*keys, F.col(_T).alias("_next"), F.col("_next").alias("_after"))
        jumps = stage(
            jumps.join(onward, [*keys, "_next"]).select(*keys, _T, F.col("_after").alias("_next")),
            "dedup-heavy-jumps",
        )
    others = [F.col(c) for c in cols if c != "seq" and c not in keys]
    return (
        rows.join(reached, [*keys, _T], "left_semi")
        .groupBy(*keys, _T)
        .agg(F.min(F.struct("seq", *others)).alias("_kept"))
        .select(*keys, "_kept.*")
        .select(*cols)
    )


def _jvm_fold(multi: DataFrame, keys: list[str], cols: list[str], h_us: int) -> DataFrame:
    """Kept rows of keys with a bounded row count, folded inside the JVM.

    Each key's rows are gathered as structs ordered by ``(time, seq)`` and
    folded with ``aggregate``.  Only kept rows are appended to the
    accumulator, and a key keeps at most one row per horizon of its time
    span, so the fold is linear in the key's rows.
    """
    row = F.struct(F.col(_T).alias("t"), F.col("seq"), *[F.col(c) for c in cols if c != "seq"])
    gathered = multi.groupBy(*keys).agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    kept_type = gathered.schema["_rows"].dataType

    def step(acc, x):
        keep = acc["last"].isNull() | (x["t"] >= acc["last"] + F.lit(h_us))
        return F.when(
            keep, F.struct(x["t"].alias("last"), F.array_append(acc["kept"], x).alias("kept"))
        ).otherwise(acc)

    zero = F.struct(
        F.lit(None).cast("bigint").alias("last"),
        F.array().cast(kept_type).alias("kept"),
    )
    folded = gathered.select(F.aggregate("_rows", zero, step, lambda acc: acc["kept"]).alias("_kept"))
    return folded.select(F.inline("_kept")).select(*cols)


def txn_dedup(
    movements: DataFrame,
    keys: tuple[str, ...] | list[str] = ("transaction_id",),
    horizon: timedelta = timedelta(hours=10),
    heavy_key_rows: int = 200_000,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Rows kept by the fixed-horizon dedup; columns unchanged.

    ``max_key_rows`` is an optional upper bound on the rows one key can hold
    (the input's row count will do).  When it is at most ``heavy_key_rows``
    no key can be heavy and the probe for heavy keys, which costs a pass
    over the input, is skipped.
    """
    keys = list(keys)
    h_us = _horizon_us(horizon)
    out_cols = movements.columns
    rows = _with_time(movements, h_us)
    summary = _summary(rows, keys, h_us)
    hot = None
    if max_key_rows is None or max_key_rows > heavy_key_rows:
        # Staged once (one row per key): it finds the heavy keys and feeds the
        # join below without a second aggregation pass.
        summary = stage(summary, "dedup-summary")
        heavy = summary.where(F.col("_n") > F.lit(heavy_key_rows)).select(*keys)
        n_heavy = heavy.count()
        if n_heavy:
            if n_heavy <= BROADCAST_KEYS:
                heavy = F.broadcast(heavy)
            heavy_rows = rows.join(heavy, keys, "left_semi").select(*out_cols, _T)
            hot = _kept_of_heavy(heavy_rows, keys, out_cols, h_us)
            # Heavy keys leave before the shuffle by key, so none lands in one task.
            rows = rows.join(heavy, keys, "left_anti")
    # A key within one horizon sends only its first row into the fold.
    open_rows = rows.join(summary, keys, "inner").where(
        ~F.col("_single") | (F.col("seq") == F.col("_first_seq"))
    )
    kept = _jvm_fold(open_rows, keys, out_cols, h_us)
    return kept.unionByName(hot) if hot is not None else kept


def dedup_outcomes(
    movements: DataFrame,
    keys: tuple[str, ...] | list[str] = ("transaction_id",),
    horizon: timedelta = timedelta(hours=10),
    heavy_key_rows: int = 200_000,
    kept: DataFrame | None = None,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Every input row with the kept row that decides it.

    Columns: the input columns plus ``kept_seq`` (its own seq when kept) and
    ``lag_ms`` (arrival gap to that kept row, truncated to milliseconds).
    """
    keys = list(keys)
    h_us = _horizon_us(horizon)
    if kept is None:
        kept = txn_dedup(movements, keys, horizon, heavy_key_rows, max_key_rows)
    deciding = (
        _with_time(kept.select(*keys, "seq", "arrival_ts"), h_us)
        .select(
            *keys,
            F.struct(F.col(_T).alias("t"), F.col("seq").alias("seq")).alias("_k"),
            F.explode(F.array(F.col(_B), F.col(_B) + F.lit(1))).alias(_B),
        )
        .groupBy(*keys, _B)
        .agg(F.collect_list("_k").alias("_kept"))  # two at most
    )
    here = F.struct(F.col(_T).alias("t"), F.col("seq").alias("seq"))
    decided = _with_time(movements, h_us).join(deciding, keys + [_B], "inner").withColumn(
        "_k", F.array_max(F.filter("_kept", lambda k: k <= here))
    )
    return decided.select(
        *movements.columns,
        F.col("_k.seq").alias("kept_seq"),
        F.floor((F.col(_T) - F.col("_k.t")) / F.lit(1000)).cast("long").alias("lag_ms"),
    )
