"""Readers for the message table/stream, branch snapshots, counter store
snapshot and lookup requests.

Every reader declares its schema: nothing is inferred, so a damaged file or a
new column never changes the types the operators see.  Only the declared
columns are read, which Spark pushes into the Parquet scan (``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("msg_id", T.StringType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

BRANCH_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("cpy_id", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("open_date", T.DateType()),
    ]
)

COUNTER_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("counter_key", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("updated_ts", T.TimestampType()),
    ]
)

LOOKUP_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("request_ts", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("counter_key", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Raw change messages as a table: every row, payload byte for byte."""
    return _read(spark, path, MESSAGE_SCHEMA)


def stream_messages(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw change messages as a stream of Parquet files appended to ``folder``.

    Files are consumed oldest first; the checkpoint of the query that reads
    this stream records which files were consumed, so each row is delivered
    once across batches and restarts.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def read_branch_snapshots(
    spark: SparkSession,
    path: str,
    branch_col: str = "branch_id",
    company_col: str = "cpy_id",
    read_col: str = "snapshot_ts",
) -> DataFrame:
    """All reads of the branch-to-company view, as stored.

    The view's column names are parameters; they are read as text and
    renamed to ``snapshot_ts, branch_id, cpy_id`` for the operators.
    """
    if (branch_col, company_col, read_col) == ("branch_id", "cpy_id", "snapshot_ts"):
        return _read(spark, path, BRANCH_SNAPSHOT_SCHEMA)
    raw = spark.read.parquet(path)
    return raw.select(
        F.col(read_col).cast("timestamp").alias("snapshot_ts"),
        F.col(branch_col).cast("string").alias("branch_id"),
        F.col(company_col).cast("string").alias("cpy_id"),
    )


def read_counter_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Counter store contents before the span."""
    return _read(spark, path, COUNTER_SNAPSHOT_SCHEMA)


def read_lookup_requests(spark: SparkSession, path: str) -> DataFrame:
    """Counter keys asked for by store applications."""
    return _read(spark, path, LOOKUP_REQUEST_SCHEMA)
