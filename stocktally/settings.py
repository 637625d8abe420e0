"""Job parameters and session helpers shared by all operators."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

# Envelope keys a change event may carry at its top level (strict parsing
# rejects any other key).
ENVELOPE_KEYS = ("before", "after", "source", "op", "ts_ms", "transaction")

# Reject reasons, in priority order: the first that applies wins.
REJECT_REASONS = (
    "malformed_json",
    "unknown_field",
    "missing_field",
    "unknown_branch",
    "bad_value",
    "too_late",
)


@dataclass(frozen=True)
class CounterSettings:
    """Parameters of the counter job.

    The defaults are the production values: movements of the transaction
    detail table, deduplicated per transaction id for 10 hours of arrival
    time, companies 1, 2 and 3 counted, keys joined with a pipe.  The branch
    view's reads (one every 10 hours) come with the snapshot table; each
    movement joins the read in force at its arrival.
    """

    # Keys of ``after`` that fill branch, sku, transaction_id and value.
    fields: tuple[tuple[str, str], ...] = (
        ("branch_id_no", "branch"),
        ("sku_no", "sku"),
        ("transaction_id", "transaction_id"),
        ("value", "value"),
    )
    source_table: str = "TRANSACTION_DETAIL"
    dedup_keys: tuple[str, ...] = ("transaction_id",)
    horizon: timedelta = timedelta(hours=10)
    route0_companies: tuple[str, ...] = ("1", "2", "3")
    separator: str = "|"
    strict: bool = True
    # Dedup keys with more rows than this are resolved by the distributed
    # bucket walk instead of one in-memory fold per key.
    heavy_key_rows: int = 200_000
    # The streaming dedup keeps state per hash bucket of keys (one Python
    # call folds a bucket).  Raise it with the number of keys alive within
    # one horizon.
    dedup_state_buckets: int = 256
    # Messages of the stream further behind the newest one than this are set
    # aside as too_late; nearer ones are judged as if they had come in order.
    allowed_lateness: timedelta = timedelta(hours=6)
    # If false, those are compared with the times still held instead.
    set_aside_late: bool = True
    # Late rejects (unknown branch, bad value) are broadcast to pick their
    # payloads out of the message scan when at most this many rows.
    broadcast_max_rows: int = 2_000_000

    @property
    def horizon_us(self) -> int:
        return int(self.horizon.total_seconds() * 1_000_000)


DEFAULT = CounterSettings()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` setting.  Only when it is
    unset on a local master (local runs and tests) a fresh folder under the
    system temporary directory is created and registered; on a cluster an
    unset setting is an error, since executors cannot share a local folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    import tempfile

    path = tempfile.mkdtemp(prefix="stocktally-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stage(df, name: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads the staged files instead of
    recomputing the stage), and later reads get Parquet column pruning and
    predicate pushdown, which an RDD checkpoint would not give.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
