"""The branch-to-company dimension: scan, clean, validate, refresh, enrich.

The branch view is read in full at job start and every refresh period; each
read is a *snapshot* identified by ``snapshot_ts``.  A movement is joined with
the snapshot in force at its arrival (the greatest ``snapshot_ts`` not after
``arrival_ts``, or the earliest one for movements before the first read), so
a replayed batch or a stream joins exactly the data a backfill joins.

Cleaning rules: rows with a null branch or company are skipped, identical
rows collapse, and a branch mapped to two different companies within one
read is an error that stops the job (a join would double count).  Texts are
compared exactly: no trimming, case and leading zeros count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktally.operators.joins import bounded_broadcast


class SnapshotConflictError(RuntimeError):
    """A read of the branch view maps one branch to several companies."""


def latest_read(snapshots: DataFrame) -> DataFrame:
    """Rows of the greatest ``snapshot_ts`` (an equi-join with a 1-row max)."""
    last = snapshots.agg(F.max("snapshot_ts").alias("_last"))
    return snapshots.join(bounded_broadcast(last), F.col("snapshot_ts") == F.col("_last")).drop("_last")


def select_read(snapshots: DataFrame, snapshot_ts=None) -> DataFrame:
    """Rows of one read: ``snapshot_ts`` given, else the latest."""
    if snapshot_ts is None:
        return latest_read(snapshots)
    return snapshots.where(F.col("snapshot_ts") == F.lit(snapshot_ts).cast("timestamp"))


def dimension_scan(snapshots: DataFrame, snapshot_ts=None) -> DataFrame:
    """Branch and company texts of every row of one read, uncleaned."""
    return select_read(snapshots, snapshot_ts).select("branch_id", "cpy_id")


def _conflict_message() -> F.Column:
    return F.concat(
        F.lit("conflicting companies in branch snapshot "),
        F.col("snapshot_ts").cast("string"),
        F.lit(" for branch '"),
        F.col("branch_id"),
        F.lit("': "),
        F.col("_lo"),
        F.lit(" and "),
        F.col("_hi"),
    )


def _collapse(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("branch_id").isNotNull() & F.col("cpy_id").isNotNull())
        .groupBy("snapshot_ts", "branch_id")
        .agg(F.min("cpy_id").alias("_lo"), F.max("cpy_id").alias("_hi"))
    )


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """All reads cleaned: one row per ``(snapshot_ts, branch_id)``.

    A conflict raises inside the job (``raise_error`` in a filter, so the
    check cannot be pruned away and needs no extra pass).
    """
    collapsed = _collapse(snapshots)
    ok = F.when(F.col("_lo") != F.col("_hi"), F.raise_error(_conflict_message())).otherwise(F.lit(True))
    return collapsed.where(ok).select("snapshot_ts", "branch_id", F.col("_lo").alias("cpy_id"))


def dimension_map(snapshots: DataFrame, snapshot_ts=None) -> DataFrame:
    """Lookup branch -> company of one read (default the latest), validated."""
    return clean_snapshots(select_read(snapshots, snapshot_ts)).select("branch_id", "cpy_id")


def dimension_conflicts(snapshots: DataFrame) -> DataFrame:
    """Branches mapped to two or more companies within one read."""
    rows = snapshots.where(F.col("branch_id").isNotNull() & F.col("cpy_id").isNotNull())
    return (
        rows.groupBy("snapshot_ts", "branch_id")
        .agg(
            F.array_sort(F.collect_set("cpy_id")).alias("companies"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.size("companies") >= 2)
    )


def clean_snapshots_lenient(snapshots: DataFrame) -> DataFrame:
    """All reads cleaned, with conflicting branches left out of their read."""
    return (
        _collapse(snapshots)
        .where(F.col("_lo") == F.col("_hi"))
        .select("snapshot_ts", "branch_id", F.col("_lo").alias("cpy_id"))
    )


def snapshot_reads(snapshots: DataFrame) -> DataFrame:
    """One row per read with the arrival interval it serves.

    ``valid_from`` is null for the earliest read (it also serves movements
    before it); ``valid_to`` is the next read's time, null for the last.
    The number of reads grows with the time span (one per refresh period),
    not with the data, so this frame is small by construction.
    """
    reads = snapshots.select("snapshot_ts").distinct()
    w = Window.orderBy("snapshot_ts")
    return reads.select(
        "snapshot_ts",
        F.when(F.row_number().over(w) > 1, F.col("snapshot_ts")).alias("valid_from"),
        F.lead("snapshot_ts").over(w).alias("valid_to"),
    )


def assign_snapshot(movements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attach ``snapshot_ts``, the read in force at each movement's arrival.

    An equi-join on the arrival day: each read is listed for every day its
    interval touches (open ends clamped to the first and last read's day),
    and a movement's day is clamped the same way, so each movement meets
    only the one to three reads of its day before the exact range test --
    the cost does not grow with the number of reads in the span.
    """
    reads = snapshot_reads(snapshots)
    first_day = snapshots.agg(F.to_date(F.min("snapshot_ts"))).scalar()
    last_day = snapshots.agg(F.to_date(F.max("snapshot_ts"))).scalar()
    lo = F.coalesce(F.to_date("valid_from"), first_day)
    hi = F.coalesce(F.to_date("valid_to"), last_day)
    by_day = reads.select(
        "snapshot_ts", "valid_from", "valid_to", F.explode(F.sequence(lo, F.greatest(lo, hi))).alias("_day")
    )
    day = F.least(F.greatest(F.to_date("arrival_ts"), first_day), last_day)
    cond = (F.col("_mday") == F.col("_day")) & (
        (F.col("valid_from").isNull() | (F.col("arrival_ts") >= F.col("valid_from")))
        & (F.col("valid_to").isNull() | (F.col("arrival_ts") < F.col("valid_to")))
    )
    return (
        movements.withColumn("_mday", day)
        .join(bounded_broadcast(by_day), cond, "inner")
        .drop("valid_from", "valid_to", "_day", "_mday")
    )


def enrich(assigned: DataFrame, clean: DataFrame, how: str = "inner") -> DataFrame:
    """Join movements carrying ``snapshot_ts`` with cleaned reads on the branch.

    ``how='inner'`` keeps matched movements with ``company``; ``'left_anti'``
    gives the unmatched (unknown branch) movements.
    """
    dim = clean.select("snapshot_ts", F.col("branch_id").alias("branch"), F.col("cpy_id").alias("company"))
    return assigned.join(dim, ["snapshot_ts", "branch"], how)


def dimension_refresh(kept: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Deduplicated movements enriched from the read in force at arrival."""
    assigned = assign_snapshot(kept, snapshots)
    out = enrich(assigned, clean_snapshots(snapshots), "inner")
    return out.select(
        "seq", "arrival_ts", "branch", "company", "sku", "transaction_id", "value", "snapshot_ts"
    )


def unknown_branch_rows(kept: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Deduplicated movements whose branch is missing from the read in force."""
    assigned = assign_snapshot(kept, snapshots)
    return enrich(assigned, clean_snapshots(snapshots), "left_anti")


def branch_enrich(kept: DataFrame, snapshots: DataFrame, snapshot_ts=None) -> DataFrame:
    """Join movements with one read (default the earliest, as at job start)."""
    if snapshot_ts is None:
        first = snapshots.agg(F.min("snapshot_ts").alias("_first"))
        read = snapshots.join(bounded_broadcast(first), F.col("snapshot_ts") == F.col("_first")).drop("_first")
    else:
        read = select_read(snapshots, snapshot_ts)
    lookup = clean_snapshots(read).select(F.col("branch_id").alias("branch"), F.col("cpy_id").alias("company"))
    return kept.join(lookup, "branch", "inner").select(
        "seq", "arrival_ts", "branch", "company", "sku", "transaction_id", "value"
    )
