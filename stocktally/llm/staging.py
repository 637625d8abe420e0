"""Intermediate tables on shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from stocktally.settings import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet under the shared folder and read it back.

    The written table cuts the lineage: when an executor is lost, later stages
    read the files again instead of repeating the work before them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``staged``, and laid out by ``key``: grouping or joining by it moves only the other side.

    Spark keeps the layout with the table, so the table is registered under a name of its own.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    table = os.path.basename(path).replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(table)
    return spark.table(table)
