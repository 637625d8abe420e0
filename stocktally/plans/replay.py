"""A second judgement of quarantined messages, after the parser and the branch view were mended.

Unknown envelope keys no longer reject a message, and a branch that the read in
force did not hold takes its company from the first later read that does.  What
was counted before is never touched: a recovered movement counts only if no row
of its transaction kept before, or earlier in the replay, lies within a horizon
of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.functions.totals import exact_sum
from stocktally.operators import cdc, dedup, dimension
from stocktally.operators.counters import outcome_column, with_delta
from stocktally.plans.backfill import CounterRun
from stocktally.plans.reports import unknown_branch_recovery
from stocktally.settings import stage
from stocktally.streaming.sink import CounterStore

REPLAY_RUN = "replay"
STILL_REJECTED = ("malformed_json", "missing_field", "unknown_branch", "bad_value")


def _away_from_kept(rows: DataFrame, kept: DataFrame, keys: list[str], h_us: int) -> DataFrame:
    """Rows at least a horizon before and after every kept row of their keys."""
    time = F.unix_micros("arrival_ts")
    bucket = F.floor(time / F.lit(h_us))
    # A row within one horizon of a kept row lies in its bucket or in one beside it.
    near = kept.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        time.alias("_kept"),
        F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("_bucket"),
    )
    meets = (bucket == F.col("_bucket")) & (F.abs(time - F.col("_kept")) < h_us)
    for k in keys:
        meets = meets & (F.col(k) == F.col(f"_{k}"))
    return rows.join(near, meets, "left_anti")


def replay_rejects(run: CounterRun) -> DataFrame:
    """``seq, outcome, counter_key, delta, arrival_ts, payload`` of every message that ``run`` rejected.

    ``counter_key`` and ``delta`` are null unless the message is now counted.
    """
    s = run.settings
    run.stage_matched()
    quarantined = run.classified.where("reason is not null").select("seq", "arrival_ts", "payload")
    parsed = stage(cdc.classify_messages(quarantined, strict=False, fields=s.fields), "replay-parsed")
    early = parsed.select(
        "seq", F.coalesce("reason", F.when(F.col("source_table") != s.source_table, "filtered")).alias("outcome")
    )
    movements = cdc.table_filter(cdc.movements_of(parsed), s.source_table)
    free = _away_from_kept(movements, run.matched, list(s.dedup_keys), s.horizon_us)
    recovered = stage(dedup.txn_dedup(free, s.dedup_keys, s.horizon, s.heavy_key_rows), "replay-kept")
    duplicates = movements.join(recovered, "seq", "left_anti").select("seq", F.lit("duplicate").alias("outcome"))

    again = dimension.enrich(dimension.assign_snapshot(recovered, run.snapshots), run.clean_dimension, "left")
    rejected_late = run.matched.where(outcome_column(s.route0_companies).isin("unknown_branch", "bad_value"))
    judged = rejected_late.unionByName(again)
    later = unknown_branch_recovery(judged.where("company is null"), run.clean_dimension).select("seq", "cpy_id")
    judged = judged.join(later, "seq", "left").withColumn("company", F.coalesce("company", "cpy_id"))
    judged = with_delta(judged, s.separator).withColumn("outcome", outcome_column(s.route0_companies))
    counted = F.col("outcome") == "counted"
    outcomes = (
        early.where("outcome is not null")
        .unionByName(duplicates)
        .unionByName(
            judged.select(
                "seq", "outcome", F.when(counted, F.col("counter_key")).alias("counter_key"),
                F.when(counted, F.col("delta")).alias("delta"),
            ),
            allowMissingColumns=True,
        )
    )
    return outcomes.join(run.messages.select("seq", "arrival_ts", "payload"), "seq")


def apply_replay(store: CounterStore, replayed: DataFrame, number: int = 0) -> bool:
    """Add recovered movements to the store and keep the rest in quarantine with their new reasons.

    A replay is applied once under its ``number``; again, it changes nothing and returns False.
    """
    deltas = replayed.where("outcome = 'counted'").groupBy("counter_key").agg(
        exact_sum(F.col("delta")).alias("delta"), F.max("arrival_ts").alias("last_arrival")
    )
    rejects = replayed.where(F.col("outcome").isin(*STILL_REJECTED)).withColumnRenamed("outcome", "reason")
    return store.apply_batch(REPLAY_RUN, number, deltas, rejects)
