"""Property tests of the dedup and the one-outcome law on generated feeds."""

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stocktally.plans.backfill import CounterRun
from tests.conftest import change_event, messages, snapshots

ROW = st.tuples(
    st.integers(0, 80).map(lambda q: q / 4),  # arrival hour, quarter-hour steps
    st.sampled_from(["10", "20", "99", "010"]),  # branch (99 and 010 unknown)
    st.sampled_from([1, 2, 3]),  # transaction id
    st.sampled_from([5, -3, "7", 1.5, " 2"]),  # value, some not integers
    st.sampled_from(["TRANSACTION_DETAIL", "AUDIT_LOG"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_every_message_has_one_outcome_and_kept_rows_are_a_horizon_apart(spark, rows):
    msgs = messages(spark, [(i, h, change_event(b, 1, t, v, table=tb)) for i, (h, b, t, v, tb) in enumerate(rows)])
    run = CounterRun(msgs, snapshots(spark, {0: [("10", "1"), ("20", "5")]}))
    counted = {r.seq for r in run.ledger.collect()}
    rejected = {r.seq for r in run.rejects.collect()}
    movements = {r.seq for r in run.movements.collect()}
    filtered = {r.seq for r in run.filtered.collect()}
    kept = run.kept.collect()
    route1 = {r.seq for r in run.routed.where("route = 1").collect()}
    groups = [counted, rejected, movements - filtered, filtered - {r.seq for r in kept}, route1]
    assert sum(len(g) for g in groups) == len(rows)
    by_id = {}
    for r in sorted(kept, key=lambda r: (r.arrival_ts, r.seq)):
        by_id.setdefault(r.transaction_id, []).append(r.arrival_ts)
    for times in by_id.values():
        assert all(b - a >= timedelta(hours=10) for a, b in zip(times, times[1:]))
