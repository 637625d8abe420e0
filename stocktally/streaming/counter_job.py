"""The live counter job on Structured Streaming.

Plan of one micro-batch:

    messages --parse once--> reasons | movements --exact dedup against earlier batches-->
    snapshot in force -> branch join -> route -> counter key
    -> per-key deltas, rejects, ledger, outcomes, dedup memory -> CounterStore (once per batch)

What the dedup has to remember is committed with the batch's results, so a
restart resumes with exactly what the counted batches kept; a checkpoint goes
with its store.  The branch view comes either from a ``BranchViewCapture``, which
re-reads the live view every refresh period and keeps each read, or from a
function that returns the reads that some other job keeps.  Each movement joins
the read in force at its arrival, exactly as the batch job does, so a replayed
batch joins the same data.  The batch's results are written as one attempt and
committed by batch id, so a re-delivered batch counts once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.functions.envelope import bigint_text
from stocktally.operators import cdc
from stocktally.operators.counters import outcome_column
from stocktally.operators.dimension import clean_snapshots
from stocktally.plans.backfill import LEDGER_COLUMNS, CounterRun
from stocktally.plans.reports import key_deltas
from stocktally.settings import DEFAULT, CounterSettings
from stocktally.sources import stream_messages
from stocktally.streaming.batch_dedup import KEY, Memory, first_memory, is_too_late, kept_of_batch, still_needed
from stocktally.streaming.branch_view import BranchViewCapture, time_span
from stocktally.streaming.dedup_state import key_text
from stocktally.streaming.sink import CounterStore


def decoded_messages(
    raw: DataFrame, reads: DataFrame, memory: Memory = Memory(), settings: CounterSettings = DEFAULT
) -> DataFrame:
    """Every message of a batch with its fields and the ``reason`` that keeps it from the dedup, if any.

    ``reason`` is a parse reason, ``too_late``, or ``filtered`` for another
    source table.  The payload stays only with messages that are or may still be
    rejected: a branch that every read of the view knows cannot be unknown.
    """
    decoded = cdc.classify_messages(raw, strict=settings.strict, fields=settings.fields).select(
        *cdc.MOVEMENT_COLUMNS, "payload", "reason"
    )
    timed = reads.where(F.col("snapshot_ts").isNotNull())
    number = timed.agg(F.count_distinct("snapshot_ts")).scalar()
    steady = clean_snapshots(timed).groupBy(F.col("branch_id").alias("branch")).agg(F.count(F.lit(1)).alias("_reads"))
    steady = steady.where(F.col("_reads") == number)
    reason = F.coalesce(
        "reason",
        F.when(F.col("source_table") != settings.source_table, "filtered"),
        F.when(is_too_late(memory, settings), "too_late"),
    )
    harmless = F.coalesce(reason == "filtered", F.col("_reads").isNotNull() & bigint_text(F.col("value")).isNotNull())
    return decoded.join(steady, "branch", "left").select(
        *cdc.MOVEMENT_COLUMNS,
        F.when(~harmless, F.col("payload")).alias("payload"),
        reason.alias("reason"),
        F.when(reason.isNull(), key_text(settings.dedup_keys)).alias(KEY),
    )


def message_outcomes(batch: DataFrame, matched: DataFrame, settings: CounterSettings = DEFAULT) -> DataFrame:
    """``seq, outcome`` of every message; ``matched`` holds the kept ones with their company."""
    judged = batch.where(F.col("reason").isNull() & F.col("arrival_ts").isNotNull())
    # Counts the rows of each seq, which a join would not.
    duplicates = judged.select("seq").exceptAll(matched.select("seq"))
    return (
        batch.where(F.col("reason").isNotNull())
        .select("seq", F.col("reason").alias("outcome"))
        .unionByName(duplicates.select("seq", F.lit("duplicate").alias("outcome")))
        .unionByName(matched.select("seq", outcome_column(settings.route0_companies).alias("outcome")))
    )


class CounterStreamJob:
    """Run the streaming counter job.

    ``source`` is a streaming DataFrame of messages, or a folder of message
    files.  ``branches`` supplies the reads of the branch view.  With
    ``record_outcomes`` the store also keeps what became of each message.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: DataFrame | str,
        branches: BranchViewCapture | Callable[[], DataFrame],
        store: CounterStore,
        checkpoint: str,
        settings: CounterSettings = DEFAULT,
        max_files_per_trigger: int | None = 1,
        name: str = "stock_counters",
        redeliver: bool = False,  # deliver every batch twice (replay check)
        on_batch: Callable[[int, str], None] | None = None,
        trigger: dict | None = None,
        already_kept: DataFrame | None = None,
        record_outcomes: bool = False,
    ):
        self.spark = spark
        self.source = source
        self.branches = branches
        self.store = store
        self.checkpoint = checkpoint
        self.settings = settings
        self.max_files = max_files_per_trigger
        self.name = name
        self.redeliver = redeliver
        self.on_batch = on_batch
        # availableNow drains what is there and stops (backfills, tests); a
        # live job passes e.g. {"processingTime": "1 minute"}.
        self.trigger = trigger or {"availableNow": True}
        self.already_kept = already_kept
        self.record_outcomes = record_outcomes
        self.query = None

    def _reads(self, batch: DataFrame) -> DataFrame:
        if not isinstance(self.branches, BranchViewCapture):
            return self.branches()
        span = time_span(batch)
        if span:
            self.branches.advance(*span)
        return self.branches.reads()

    def _run_id(self) -> str:
        for q in self.spark.streams.active:
            if q.name == self.name:
                return str(q.id)
        raise RuntimeError(f"streaming query {self.name} is not active")

    def _memory(self, run_id: str, batch_id: int) -> Memory:
        """What the dedup knows before the batch."""
        if batch_id > 0:
            return self.store.memory_after(run_id, batch_id - 1)
        return Memory() if self.already_kept is None else first_memory(self.already_kept, self.settings)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Count a batch of decoded messages, unless the store holds it already."""
        run_id = self._run_id()
        if self.store.is_committed(run_id, batch_id):
            return
        judged = batch.where(F.col("reason").isNull())
        newest, rows = judged.agg(F.max(F.unix_micros("arrival_ts")), F.count(F.lit(1))).first()
        newest = max((t for t in (newest, self._before.newest_us) if t is not None), default=None)
        kept = kept_of_batch(judged.drop("reason"), self._before, self.settings, rows)
        run = CounterRun.after_dedup(kept, self._branch_reads, self.settings)
        # The ledger, the rejects and the memory share one pass of the dedup.
        matched = run.__dict__["matched"] = run.matched.persist()
        try:
            late = matched.withColumn("reason", outcome_column(self.settings.route0_companies))
            rejects = batch.where("reason <> 'filtered'").select(*cdc.REJECT_COLUMNS).unionByName(
                late.where("reason in ('unknown_branch', 'bad_value')").select(*cdc.REJECT_COLUMNS)
            )
            held = matched.select(KEY, F.unix_micros("arrival_ts").alias("kept_us"))
            if self._before.held is not None:
                held = held.unionByName(self._before.held)
            outcomes = message_outcomes(batch, matched, self.settings) if self.record_outcomes else None
            if self.on_batch:
                self.on_batch(batch_id, "before_write")
            self.store.apply_batch(
                run_id, batch_id, key_deltas(run.ledger), rejects, run.ledger.select(*LEDGER_COLUMNS), outcomes,
                memory=still_needed(held, newest, self.settings),
            )
        finally:
            matched.unpersist()
        if self.on_batch:
            self.on_batch(batch_id, "after_commit")

    def _each_batch(self, raw: DataFrame, batch_id: int) -> None:
        run_id = self._run_id()
        if self.store.is_committed(run_id, batch_id):
            return
        self._before = self._memory(run_id, batch_id)
        self._branch_reads = self._reads(raw)
        # Every reader of the batch, also one that gets it again, shares one pass of the decoding.
        batch = decoded_messages(raw, self._branch_reads, self._before, self.settings).persist()
        try:
            self.process(batch, batch_id)
            if self.redeliver:
                self.process(batch, batch_id)
        finally:
            batch.unpersist()

    def start(self):
        raw = self.source
        if isinstance(raw, str):
            raw = stream_messages(self.spark, raw, self.max_files)
        self.query = (
            raw.select("seq", "arrival_ts", "payload")
            .writeStream.queryName(self.name)
            .foreachBatch(self._each_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**self.trigger)
            .start()
        )
        return self.query

    def run(self, timeout: timedelta = timedelta(minutes=30)) -> None:
        """Process everything available, then stop (with the default trigger)."""
        q = self.start()
        finished = q.awaitTermination(int(timeout.total_seconds()))
        if not finished:
            q.stop()
            raise TimeoutError(f"streaming counter job did not drain within {timeout}")
        if q.exception() is not None:
            raise q.exception()
