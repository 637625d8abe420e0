import random

import pytest

from stocktally.operators import dedup
from tests.conftest import at

COLS = "seq long, arrival_ts timestamp, branch string, sku string, transaction_id string, source_table string, value string"


def brute_force(rows, horizon_h=10.0, keyfn=lambda r: r[2]):
    """Brute-force fold: rows are (seq, hours, txn, sku)."""
    kept, owner = set(), {}
    last = {}
    for seq, h, txn, sku in sorted(rows, key=lambda r: (r[1], r[0])):
        k = keyfn((seq, h, txn, sku))
        if k not in last or h >= last[k][0] + horizon_h:
            last[k] = (h, seq)
            kept.add(seq)
        owner[seq] = last[k][1]
    return kept, owner


def frame(spark, rows):
    data = [(seq, at(h), "10", sku, txn, "TRANSACTION_DETAIL", "1") for seq, h, txn, sku in rows]
    return spark.createDataFrame(data, COLS)


def test_fixed_horizon_example(spark):
    rows = [(1, 0, "a", "1"), (2, 6, "a", "1"), (3, 12, "a", "1"), (4, 18, "a", "1")]
    kept = {r.seq for r in dedup.txn_dedup(frame(spark, rows)).collect()}
    assert kept == {1, 3}


def test_exact_horizon_kept_and_ties_by_seq(spark):
    rows = [(5, 0, "a", "1"), (4, 0, "a", "2"), (6, 10, "a", "1"), (7, 9.999, "b", "1"), (8, 19.999, "b", "1")]
    kept = {r.seq for r in dedup.txn_dedup(frame(spark, rows)).collect()}
    assert kept == {4, 6, 7, 8}


def random_rows(seed, n=300, keys=8, span_h=80):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        h = round(rnd.uniform(0, span_h) * 4) / 4  # quarter hours: many ties and exact horizons
        rows.append((seq, h, f"t{rnd.randrange(keys)}", str(rnd.randrange(3))))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("heavy", [200_000, 5])
def test_matches_brute_force_on_all_tiers(spark, seed, heavy):
    rows = random_rows(seed)
    expected, owner = brute_force(rows)
    df = frame(spark, rows)
    kept = {r.seq for r in dedup.txn_dedup(df, heavy_key_rows=heavy).collect()}
    assert kept == expected
    out = dedup.dedup_outcomes(df, heavy_key_rows=heavy).collect()
    assert {r.seq: r.kept_seq for r in out} == owner
    for r in out:
        if r.kept_seq != r.seq:
            assert 0 <= r.lag_ms < 36_000_000


def test_by_line_keys(spark):
    rows = random_rows(3, n=200)
    expected, _ = brute_force(rows, keyfn=lambda r: (r[2], r[3]))
    kept = {r.seq for r in dedup.txn_dedup(frame(spark, rows), ("transaction_id", "sku")).collect()}
    assert kept == expected


def test_keep_positions():
    import numpy as np

    t = np.array([0, 1, 5, 10, 10, 19, 20, 35], dtype=np.int64)
    assert dedup.keep_positions(t, 10).tolist() == [0, 3, 6, 7]


def test_reordering_input_does_not_change_result(spark):
    rows = random_rows(4, n=150)
    a = {r.seq for r in dedup.txn_dedup(frame(spark, rows)).collect()}
    b = {r.seq for r in dedup.txn_dedup(frame(spark, list(reversed(rows))).repartition(3)).collect()}
    assert a == b


def test_heavy_walk_with_gaps_between_buckets(spark):
    # one hot key with rows in non-adjacent 10-hour buckets plus a dense stretch
    rows = [(i, h, "0", "1") for i, h in enumerate([0, 0.5, 9.9, 10.0, 10.2, 35, 36, 44.9, 45, 45, 100, 100.5, 109.99, 110])]
    rows += [(100 + i, 3 * i % 50, "x", "2") for i in range(20)]
    expected, owner = brute_force(rows)
    df = frame(spark, rows)
    assert {r.seq for r in dedup.txn_dedup(df, heavy_key_rows=3).collect()} == expected


def test_a_year_of_one_hot_id_takes_few_jobs(spark):
    rows = [(i, round(i * 3.37, 2), "0", "1") for i in range(2_600)]
    expected, _ = brute_force(rows)
    spark.sparkContext.setJobGroup("hot id", "a year of one hot id")
    kept = {r.seq for r in dedup.txn_dedup(frame(spark, rows), heavy_key_rows=100).collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("hot id")
    spark.sparkContext.setJobGroup("other", "other tests")
    assert kept == expected and len(kept) > 700
    assert len(jobs) < 200
