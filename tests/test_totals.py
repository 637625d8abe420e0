"""Counter totals at the edge of the 64-bit range."""

import itertools

import pytest
from pyspark.errors import PySparkException

from stocktally.operators.counters import merge_store, stock_counter
from stocktally.plans.outliers import judged_movements

MOST = 2**63 - 1


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def total(spark, values):
    rows = spark.createDataFrame([("k", v) for v in values], "counter_key string, delta long").coalesce(1)
    return stock_counter(rows).first().total


def test_row_order_does_not_matter(spark, ansi):
    for values in itertools.permutations([MOST, 5, -10]):
        assert total(spark, values) == MOST - 5


def test_overflow_fails(spark, ansi):
    with pytest.raises(PySparkException, match="64-bit"):
        total(spark, [MOST, 1])
    store = spark.createDataFrame([("k", -MOST, None)], "counter_key string, total long, updated_ts timestamp")
    deltas = spark.createDataFrame([("k", -2, None)], "counter_key string, delta long, last_arrival timestamp")
    with pytest.raises(PySparkException, match="64-bit"):
        merge_store(store, deltas).collect()


def test_every_movement_is_judged(spark):
    rows = [(i, "k", "1", f"s{i % 3}", 2 + i % 2) for i in range(12)] + [(99, "k", "1", "rare", 900), (100, "k", "2", "x", 1)]
    ledger = spark.createDataFrame(rows, "seq long, counter_key string, branch string, sku string, value long")
    judged = {r.seq: (r.level, r.score) for r in judged_movements(ledger, 4).collect()}
    assert len(judged) == len(rows)
    assert judged[0][0] == "branch_sku" and judged[99][0] == "branch" and judged[99][1] > 100
