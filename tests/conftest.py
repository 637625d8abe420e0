import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import SparkSession

from stocktally.sources import BRANCH_SNAPSHOT_SCHEMA, MESSAGE_SCHEMA

BASE = datetime(2026, 11, 2, 0, 0, 0)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stocktally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def at(hours: float) -> datetime:
    return BASE + timedelta(hours=hours)


def change_event(branch, sku, txn, value, table="TRANSACTION_DETAIL", op="c", **extra):
    """A made-up change event with the movement fields given."""
    event = {
        "before": None,
        "after": {"branch_id_no": branch, "sku_no": sku, "transaction_id": txn, "value": value},
        "source": {"table": table, "ts_ms": 1793577600000},
        "op": op,
        "ts_ms": 1793577600000,
        "transaction": None,
    }
    event.update(extra)
    return json.dumps(event)


def messages(spark, rows):
    """Rows of (seq, hours after the span start, payload) as a message table."""
    data = [(seq, f"m{seq}", at(h), at(h), None, payload) for seq, h, payload in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def snapshots(spark, reads):
    """Reads of the branch view: {hours: [(branch_id, cpy_id), ...]}."""
    data = [(at(h), b, c, None, None) for h, pairs in reads.items() for b, c in pairs]
    return spark.createDataFrame(data, BRANCH_SNAPSHOT_SCHEMA)
