"""A durable counter store on Parquet that counts every micro-batch once.

Layout under the store folder:

* ``base/version=V``       -- totals folded up to version V;
* ``base_log/version=V``   -- written after the base: per run, the last
                              batch folded into it (batches of a run commit
                              in order, so that one number per run suffices;
                              readers pick the greatest V);
* ``batches/run=R/batch=B/attempt=A`` -- one batch attempt: its per-key
                              deltas, rejects, ledger rows and what the next
                              batch's dedup needs in one table, told apart by
                              ``kind``;
* ``commits/run=R/batch=B`` -- written after the attempt's files, naming
                              the attempt that counts; its ``_SUCCESS``
                              marker is the commit point.

A batch is applied by writing a fresh attempt and then its commit record.
A batch whose commit exists is skipped, so a micro-batch that Structured
Streaming delivers again (``foreachBatch`` is at-least-once) adds nothing.
Readers combine the current base with committed attempts not yet folded, so
they never see half a batch: an attempt without a commit is ignored.
``R`` is the streaming query's id, which survives restarts from the same
checkpoint and changes with a new one, so batch ids of different runs never
collide.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from stocktally.functions.totals import exact_sum
from stocktally.streaming.batch_dedup import KEY, Memory

COMMIT_FIELDS = T.StructType(
    [
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("newest_us", T.LongType()),
    ]
)
COMMIT_SCHEMA = T.StructType(
    [*COMMIT_FIELDS, T.StructField("run", T.StringType()), T.StructField("batch", T.LongType())]
)
OUTPUT_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("counter_key", T.StringType()),
    T.StructField("delta", T.LongType()),
    T.StructField("last_arrival", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("branch", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("value", T.LongType()),
]
PARTITION_FIELDS = [
    T.StructField("run", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("attempt", T.StringType()),
]
OUTPUT_SCHEMA = T.StructType(OUTPUT_FIELDS + PARTITION_FIELDS)
LEDGER_FIELDS = ["seq", "arrival_ts", "branch", "company", "sku", "transaction_id", "value", "counter_key"]
# What the dedup kept, counted or not; a later run goes on from it.
KEPT_FIELDS = ["seq", "arrival_ts", "branch", "sku", "transaction_id"]


def _shape(df: DataFrame, kind: str) -> DataFrame:
    present = set(df.columns)
    cols = [F.lit(kind).alias("kind")]
    for f in OUTPUT_FIELDS[1:]:
        cols.append(F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


BASE_SCHEMA = T.StructType(
    [
        T.StructField("counter_key", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("updated_ts", T.TimestampType()),
        T.StructField("version", T.LongType()),
    ]
)
BASE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("folded", T.MapType(T.StringType(), T.LongType())),
        T.StructField("version", T.LongType()),
    ]
)


def _try_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


class CounterStore:
    """Counter totals as a base plus committed per-batch deltas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- writing -------------------------------------------------------------

    def initialise(self, base: DataFrame | None = None) -> None:
        """Create version 0 from ``base`` (``counter_key, total[, updated_ts]``)."""
        if self._base_versions():
            return
        if base is None:
            base = self.spark.createDataFrame([], "counter_key string, total bigint, updated_ts timestamp")
        if "updated_ts" not in base.columns:
            base = base.withColumn("updated_ts", F.lit(None).cast("timestamp"))
        self._write_base(base.select("counter_key", "total", "updated_ts"), 0, {})

    def is_committed(self, run: str, batch: int) -> bool:
        """True once the batch's commit record is complete (its ``_SUCCESS``
        marker exists).  Checking a path runs no Spark job."""
        try:
            self.spark.read.text(f"{self.path}/commits/run={run}/batch={batch}/_SUCCESS")
            return True
        except AnalysisException:
            return False

    def apply_batch(
        self,
        run: str,
        batch: int,
        deltas: DataFrame,
        rejects: DataFrame | None = None,
        ledger: DataFrame | None = None,
        outcomes: DataFrame | None = None,
        kept: DataFrame | None = None,
        memory: Memory | None = None,
    ) -> bool:
        """Add one batch's ``counter_key, delta, last_arrival`` rows once.

        ``memory`` is what the next batch's dedup starts from.

        Returns False when the batch was already committed (nothing written).
        """
        if self.is_committed(run, batch):
            return False
        attempt = uuid.uuid4().hex[:12]
        part = f"run={run}/batch={batch}/attempt={attempt}"
        out = _shape(deltas.select("counter_key", "delta", "last_arrival"), "delta")
        if rejects is not None:
            out = out.unionByName(_shape(rejects.select("seq", "payload", "reason"), "reject"))
        if ledger is not None:
            out = out.unionByName(_shape(ledger.select(*LEDGER_FIELDS), "ledger"))
        if outcomes is not None:
            out = out.unionByName(_shape(outcomes.select("seq", F.col("outcome").alias("reason")), "outcome"))
        if kept is not None:
            out = out.unionByName(_shape(kept.select(*KEPT_FIELDS), "kept"))
        if memory is not None:
            held = memory.held.select(F.col(KEY).alias("transaction_id"), F.col("kept_us").alias("value"))
            out = out.unionByName(_shape(held, "held"))
        out.write.parquet(f"{self.path}/batches/{part}")
        now = datetime.now(timezone.utc)
        newest = memory.newest_us if memory is not None else None
        commit = self.spark.createDataFrame([(attempt, now, newest)], COMMIT_FIELDS)
        commit.coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/commits/run={run}/batch={batch}"
        )
        return True

    def compact(self) -> int:
        """Fold every committed batch into a new base version; returns it.

        The new base is written first and becomes current only when its log
        row lands, so a concurrent reader sees the old or the new state.
        Commit records stay, so a later replay of a folded batch is still
        skipped.
        """
        version, folded = self._current()
        upto = dict(folded)
        committed = self._committed()
        if committed is not None:
            # One row per run of the job (a new checkpoint starts a new run).
            for r in committed.groupBy("run").agg(F.max("batch").alias("b")).collect():
                upto[r.run] = max(upto.get(r.run, -1), r.b)
        # Fold exactly the commits seen above; a batch committing meanwhile
        # has a greater batch id and stays pending for the new base.
        self._write_base(self._totals(version, folded, upto), version + 1, upto)
        return version + 1

    # -- reading -------------------------------------------------------------

    def totals(self) -> DataFrame:
        """One row per key: ``counter_key, total, updated_ts``."""
        version, folded = self._current()
        return self._totals(version, folded)

    def _totals(self, version: int, folded: dict, upto: dict | None = None) -> DataFrame:
        base = self.spark.read.schema(BASE_SCHEMA).parquet(f"{self.path}/base").where(
            F.col("version") == F.lit(version)
        )
        parts = [base.select("counter_key", F.col("total").alias("delta"), F.col("updated_ts").alias("last_arrival"))]
        pending = self._pending(folded, upto)
        if pending is not None:
            parts.append(pending.select("counter_key", "delta", "last_arrival"))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows.groupBy("counter_key").agg(
            exact_sum(F.col("delta")).alias("total"), F.max("last_arrival").alias("updated_ts")
        )

    def committed_table(self, kind: str) -> DataFrame | None:
        """Rows of ``reject``, ``ledger``, ``outcome`` or ``kept`` kind from committed attempts only."""
        rows = _try_read(self.spark, f"{self.path}/batches", OUTPUT_SCHEMA)
        commits = self._committed()
        if rows is None or commits is None:
            return None
        keys = commits.select("run", "batch", "attempt")
        cols = {
            "reject": ["seq", "payload", "reason"],
            "outcome": ["seq", F.col("reason").alias("outcome")],
            "kept": KEPT_FIELDS,
            "ledger": LEDGER_FIELDS,
        }[kind]
        return (
            rows.where(F.col("kind") == kind)
            .join(keys, ["run", "batch", "attempt"], "left_semi")
            .select(*cols)
        )

    def memory_after(self, run: str, batch: int) -> Memory:
        """What the dedup of the next batch starts from; only this batch's files are read."""
        if not self.is_committed(run, batch):
            raise RuntimeError(f"counter store at {self.path} does not hold batch {batch} of run {run}")
        commit = self.spark.read.schema(COMMIT_FIELDS).parquet(f"{self.path}/commits/run={run}/batch={batch}").first()
        rows = self.spark.read.schema(T.StructType(OUTPUT_FIELDS)).parquet(
            f"{self.path}/batches/run={run}/batch={batch}/attempt={commit.attempt}"
        )
        held = rows.where("kind = 'held'").select(F.col("transaction_id").alias(KEY), F.col("value").alias("kept_us"))
        return Memory(held, commit.newest_us)

    # -- internals -------------------------------------------------------------

    def _committed(self) -> DataFrame | None:
        return _try_read(self.spark, f"{self.path}/commits", COMMIT_SCHEMA)

    def _pending(self, folded: dict, upto: dict | None = None) -> DataFrame | None:
        """Deltas of committed batches that the base does not hold; only their files are read."""
        commits = self._committed()
        if commits is None:
            return None

        def batch_of(runs: dict) -> F.Column:
            last = F.lit(-1).cast("long")
            for run, batch in runs.items():
                last = F.when(F.col("run") == F.lit(run), F.lit(batch)).otherwise(last)
            return last

        live = commits.where(F.col("batch") > batch_of(folded))
        if upto is not None:
            live = live.where(F.col("batch") <= batch_of(upto))
        # One row for each batch since the last compaction.
        paths = [
            f"{self.path}/batches/run={r.run}/batch={r.batch}/attempt={r.attempt}"
            for r in live.select("run", "batch", "attempt").collect()
        ]
        if not paths:
            return None
        return self.spark.read.schema(T.StructType(OUTPUT_FIELDS)).parquet(*paths).where(F.col("kind") == "delta")

    def _base_versions(self) -> list:
        """The fold log: one small row per compaction."""
        log = _try_read(self.spark, f"{self.path}/base_log", BASE_LOG_SCHEMA)
        if log is None:
            return []
        return log.collect()

    def _current(self) -> tuple[int, dict]:
        rows = self._base_versions()
        if not rows:
            raise RuntimeError(f"counter store at {self.path} is not initialised")
        last = max(rows, key=lambda r: r.version)
        return last.version, dict(last.folded or {})

    def _write_base(self, totals: DataFrame, version: int, folded: dict) -> None:
        totals.select("counter_key", "total", "updated_ts").write.parquet(f"{self.path}/base/version={version}")
        log = self.spark.createDataFrame([(folded,)], "folded map<string,bigint>")
        log.coalesce(1).write.parquet(f"{self.path}/base_log/version={version}")
