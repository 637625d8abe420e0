import pytest

from stocktally.operators.dimension import dimension_map
from stocktally.plans.backfill import CounterRun
from tests.conftest import change_event, messages, snapshots

# seq, hour, branch, sku, transaction id, value, table
F2_ROWS = [
    (1, 0, 10, 100, 1, -5, "TRANSACTION_DETAIL"),
    (2, 1, 10, 100, 2, 20, "TRANSACTION_DETAIL"),
    (3, 2, 10, 200, 2, 7, "TRANSACTION_DETAIL"),
    (4, 3, 10, 100, 3, 99, "AUDIT_LOG"),
    (5, 4, 20, 100, 3, 4, "TRANSACTION_DETAIL"),
    (6, 5, 99, 100, 4, 8, "TRANSACTION_DETAIL"),
    (7, 6, 10, 100, 1, -5, "TRANSACTION_DETAIL"),
    (8, 7, 20, 100, 4, 8, "TRANSACTION_DETAIL"),
    (9, 8, 40, 100, 5, 6, "TRANSACTION_DETAIL"),
    (10, 9, 20, 100, 6, -4, "TRANSACTION_DETAIL"),
    (11, 10, 10, 100, 1, -5, "TRANSACTION_DETAIL"),
    (12, 11, 30, 300, 7, "-3", "TRANSACTION_DETAIL"),
    (13, 12, 30, 300, 8, 1.5, "TRANSACTION_DETAIL"),
    (14, 13, "010", 100, 9, 2, "TRANSACTION_DETAIL"),
    (15, 14, 30, 300, 10, 1, "TRANSACTION_DETAIL"),
    (16, 16, 10, 100, 1, -5, "TRANSACTION_DETAIL"),
]
F2_DIM = {0: [("10", "1"), ("20", "2"), ("30", "3"), ("40", "4")]}


def f2_run(spark, rows=F2_ROWS):
    msgs = messages(spark, [(s, h, change_event(b, k, t, v, table=tb)) for s, h, b, k, t, v, tb in rows])
    return CounterRun(msgs, snapshots(spark, F2_DIM))


def as_dict(df):
    return {r.counter_key: r.total for r in df.collect()}


def test_sample_message_gives_one_counter(spark):
    msgs = messages(spark, [(1, 0, change_event(6373, 867840, 12345, -5))])
    run = CounterRun(msgs, snapshots(spark, {0: [("6373", "1")]}))
    assert as_dict(run.counters) == {"6373|1|867840": -5}


def test_ordering_dedup_and_routing(spark):
    run = f2_run(spark)
    assert as_dict(run.counters) == {"10|1|100": 10, "20|2|100": 0, "30|3|300": -2}
    assert {r.seq for r in run.ledger.collect()} == {1, 2, 5, 10, 11, 12, 15}
    reasons = {r.seq: r.reason for r in run.rejects.collect()}
    assert reasons == {6: "unknown_branch", 13: "bad_value", 14: "unknown_branch"}
    assert {r.seq for r in run.routed.where("route = 1").collect()} == {9}


def test_every_message_has_one_outcome(spark):
    run = f2_run(spark)
    counted = {r.seq for r in run.ledger.collect()}
    rejected = {r.seq for r in run.rejects.collect()}
    filtered_out = {r.seq for r in run.movements.collect()} - {r.seq for r in run.filtered.collect()}
    kept = {r.seq for r in run.kept.collect()}
    duplicates = {r.seq for r in run.filtered.collect()} - kept
    route1 = {r.seq for r in run.routed.where("route = 1").collect()}
    groups = [counted, rejected, filtered_out, duplicates, route1]
    assert sum(len(g) for g in groups) == len(F2_ROWS)
    assert set().union(*groups) == {r[0] for r in F2_ROWS}


def test_input_order_does_not_matter(spark):
    run = f2_run(spark, list(reversed(F2_ROWS)))
    assert as_dict(run.counters) == {"10|1|100": 10, "20|2|100": 0, "30|3|300": -2}


def test_dimension_refresh_by_arrival(spark):
    rows = [(1, 1, 10, 5), (2, 2, 30, 7), (3, 9, 20, 1), (4, 10, 10, 3), (5, 11, 20, 9), (6, 12, 30, 2)]
    msgs = messages(spark, [(s, h, change_event(b, 100, s, v)) for s, h, b, v in rows])
    snaps = snapshots(spark, {0: [("10", "1"), ("20", "2")], 10: [("10", "2"), ("30", "3")]})
    run = CounterRun(msgs, snaps)
    assert as_dict(run.counters) == {"10|1|100": 5, "20|2|100": 1, "10|2|100": 3, "30|3|100": 2}
    assert {r.seq for r in run.unknown_branch.collect()} == {2, 5}


def test_movement_before_first_read_uses_earliest(spark):
    msgs = messages(spark, [(1, -3, change_event(10, 1, 1, 4))])
    run = CounterRun(msgs, snapshots(spark, {0: [("10", "1")], 10: [("10", "2")]}))
    assert as_dict(run.counters) == {"10|1|1": 4}


def test_dimension_null_and_duplicate_rows_are_harmless(spark):
    snaps = snapshots(spark, {0: [("10", "1"), ("10", "1"), ("50", None), (None, "2")]})
    assert {(r.branch_id, r.cpy_id) for r in dimension_map(snaps).collect()} == {("10", "1")}


def test_conflicting_dimension_fails_the_job(spark):
    msgs = messages(spark, [(1, 1, change_event(10, 1, 1, 4))])
    snaps = snapshots(spark, {0: [("10", "1"), ("10", "3")]})
    with pytest.raises(Exception, match="conflicting companies"):
        CounterRun(msgs, snaps).counters.collect()


def test_update_adds_whole_after_value_and_delete_is_rejected(spark):
    upd = change_event(10, 100, 1, -5, op="u", before={"branch_id_no": 10, "sku_no": 100, "transaction_id": 1, "value": -2})
    dele = '{"op":"d","after":null,"before":{"value":3},"source":{"table":"TRANSACTION_DETAIL"}}'
    msgs = messages(spark, [(1, 0, upd), (2, 1, dele)])
    run = CounterRun(msgs, snapshots(spark, F2_DIM))
    assert as_dict(run.counters) == {"10|1|100": -5}
    assert {(r.seq, r.reason) for r in run.rejects.collect()} == {(2, "missing_field")}


def test_pipe_in_sku_and_bad_values(spark):
    rows = [(1, 0, change_event(10, "5|2", 1, 3)), (2, 1, change_event(10, 7, 2, "5.0")),
            (3, 2, change_event(10, 7, 3, " 5")), (4, 3, change_event(10, 7, 4, True)),
            (5, 4, change_event(10, 7, 5, 9223372036854775808)), (6, 5, change_event(10, 7, 6, "+4"))]
    run = CounterRun(messages(spark, rows), snapshots(spark, F2_DIM))
    assert as_dict(run.counters) == {"10|1|5|2": 3, "10|1|7": 4}
    assert {r.seq for r in run.bad_values.collect()} == {2, 3, 4, 5}
