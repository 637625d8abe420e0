import pytest

from stocktally.operators import dimension
from stocktally.plans import reports
from tests.conftest import at, snapshots


def test_dimension_map_names_snapshot_and_branch_on_conflict(spark):
    snaps = snapshots(spark, {0: [("10", "1")], 10: [("10", "1"), ("10", "3 "), ("20", "2")]})
    with pytest.raises(Exception, match=r"conflicting companies.*2026-11-02 10:00:00.*'10'"):
        dimension.dimension_map(snaps).collect()
    first = dimension.dimension_map(snaps, at(0))
    assert [tuple(r) for r in first.collect()] == [("10", "1")]


def test_conflicts_report_sorted_companies(spark):
    snaps = snapshots(spark, {0: [("10", "3 "), ("10", "3"), ("10", "3"), ("20", "2"), ("30", None)]})
    rows = [(r.branch_id, r.companies, r.row_count) for r in dimension.dimension_conflicts(snaps).collect()]
    assert rows == [("10", ["3", "3 "], 3)]


def test_changes_and_history(spark):
    snaps = snapshots(spark, {
        0: [("0223", "1"), ("10", "1"), ("20", "2")],
        10: [("223", "1"), ("10", "2"), ("20", "2")],
        20: [("223", "1"), ("20", "2")],
        30: [("10", "2"), ("20", "2")],
    })
    changes = {(r.snapshot_ts, r.branch_id): (r.change, r.old_cpy_id, r.new_cpy_id) for r in reports.dimension_changes(snaps).collect()}
    assert changes == {
        (at(10), "0223"): ("removed", "1", None), (at(10), "223"): ("added", None, "1"),
        (at(10), "10"): ("moved", "1", "2"), (at(20), "10"): ("removed", "2", None),
        (at(30), "223"): ("removed", "1", None), (at(30), "10"): ("added", None, "2"),
    }
    history = sorted((r.branch_id, r.cpy_id, r.valid_from, r.valid_to) for r in reports.branch_company_history(snaps).collect())
    assert history == sorted([
        ("0223", "1", at(0), at(10)), ("10", "1", at(0), at(10)), ("10", "2", at(10), at(20)),
        ("10", "2", at(30), None), ("20", "2", at(0), None), ("223", "1", at(10), at(30)),
    ])


def test_epoch_assignment_uses_read_in_force(spark):
    from tests.conftest import change_event, messages
    from stocktally.plans.backfill import CounterRun

    msgs = messages(spark, [(1, -5, change_event(1, 1, 1, 1)), (2, 9.99, change_event(1, 1, 2, 1)),
                            (3, 10, change_event(1, 1, 3, 1)), (4, 100, change_event(1, 1, 4, 1))])
    snaps = snapshots(spark, {0: [("1", "1")], 10: [("1", "1")], 30: [("1", "1")]})
    got = {r.seq: r.snapshot_ts for r in CounterRun(msgs, snaps).assigned.collect()}
    assert got == {1: at(0), 2: at(0), 3: at(10), 4: at(30)}
