"""The live job's handover, outcomes and branch view reads on small made-up feeds."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stocktally.plans.backfill import CounterRun
from stocktally.plans.source_rows import counters_against_rows
from stocktally.plans.state_size import ids_held_by_hour
from stocktally.settings import CounterSettings, scratch_path
from stocktally.sources import stream_messages
from stocktally.streaming.counter_job import CounterStreamJob
from stocktally.streaming.handover import live_job_after_archive
from stocktally.streaming.sink import CounterStore
from tests.conftest import at, change_event, messages, snapshots
from tests.test_counter_job import F2_DIM
from tests.test_streaming import f2_messages, land


def new_store(spark):
    store = CounterStore(spark, scratch_path(spark, "test-store"))
    store.initialise()
    return store


def totals(store):
    return {r.counter_key: r.total for r in store.totals().collect()}


@pytest.mark.parametrize("cuts", [[(0, 6), (6, 11), (11, 100)], [(9, 100), (0, 9)]])
def test_every_message_has_one_outcome(spark, cuts):
    store = new_store(spark)
    feed = land(spark, f2_messages(spark), cuts)
    settings = CounterSettings(set_aside_late=False, allowed_lateness=timedelta(hours=1))
    CounterStreamJob(
        spark, feed + "/*", lambda: snapshots(spark, F2_DIM), store, scratch_path(spark, "ck"), settings,
        record_outcomes=True, redeliver=True,
    ).run()
    rows = store.committed_table("outcome").collect()
    got = {r.seq: r.outcome for r in rows}
    assert len(rows) == len(got) == 16
    if cuts[0][0] == 0:
        expected = {3: "duplicate", 4: "filtered", 6: "unknown_branch", 7: "duplicate", 8: "duplicate", 9: "route_1",
                    13: "bad_value", 14: "unknown_branch", 16: "duplicate"}
        assert got == {seq: expected.get(seq, "counted") for seq in range(1, 17)}


@pytest.mark.parametrize("archive_end, live_start", [(9, 5), (12, 12), (20, 0)])
def test_archive_and_live_stream_count_every_message_once(spark, archive_end, live_start):
    msgs, snaps = f2_messages(spark), snapshots(spark, F2_DIM)
    archive = msgs.where(F.col("arrival_ts") < F.lit(at(archive_end)))
    live = msgs.where(F.col("arrival_ts") >= F.lit(at(live_start)))
    feed = land(spark, live, [(0, 12), (12, 100)])
    store, checkpoint = new_store(spark), scratch_path(spark, "ck")
    for _ in range(2):  # the second run finds nothing new
        live_job_after_archive(archive, stream_messages(spark, feed + "/*", 1), snaps, store, checkpoint).run()
    assert totals(store) == {"10|1|100": 10, "20|2|100": 0, "30|3|300": -2}
    rejects = [(r.seq, r.reason) for r in store.committed_table("reject").collect()]
    assert sorted(rejects) == [(6, "unknown_branch"), (13, "bad_value"), (14, "unknown_branch")]


def test_ids_held_equal_a_count_at_every_instant(spark):
    # "a" is kept again exactly when its horizon ends; "c" starts on the hour.
    kept = [("a", 0.25), ("a", 10.25), ("b", 0.5), ("b", 12.75), ("c", 3), ("d", 13)]
    rows = spark.createDataFrame([(k, at(h)) for k, h in kept], "transaction_id string, arrival_ts timestamp")
    got = {r.hour: r.ids_held for r in ids_held_by_hour(rows, rows).collect()}
    instants = [i / 4 for i in range(14 * 4)]
    held = {i: len({k for k, h in kept if h <= i < h + 10}) for i in instants}
    assert got == {at(hour): max(held[i] for i in instants if int(i) == hour) for hour in range(14)}
    assert ids_held_by_hour(rows.limit(0), rows.limit(0)).collect() == []


def test_counters_beside_the_source_rows(spark):
    def line(value, sku, txn, op="c", before=None):
        row = {"branch_id_no": 10, "sku_no": sku, "transaction_id": txn, "line_no": 1, "value": value}
        return change_event(10, sku, txn, value, op=op, after=None if op == "d" else row, before=before)

    gone = {"branch_id_no": 10, "sku_no": 3, "transaction_id": 3, "line_no": 1, "value": 4}
    events = [(1, 0, line(5, 1, 1)), (2, 11, line(7, 1, 1, op="u")), (3, 1, line(2, 2, 2)),
              (4, 2, line(4, 3, 3)), (5, 3, line(0, 3, 3, op="d", before=gone)), (6, 1.5, line(9, 4, 2))]
    msgs, snaps = messages(spark, events), snapshots(spark, F2_DIM)
    found = counters_against_rows(CounterRun(msgs, snaps).counters, msgs, snaps)
    assert {tuple(r) for r in found.collect()} == {
        ("10|1|1", 12, 7, 5), ("10|1|2", 2, 2, 0), ("10|1|3", 4, 0, 4), ("10|1|4", 0, 9, -9),
    }
