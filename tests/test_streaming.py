"""Stream forms against the table forms on small made-up feeds cut into batches."""

import os
import time

import pytest
from stocktally.settings import CounterSettings, scratch_path
from stocktally.streaming.counter_job import CounterStreamJob
from stocktally.streaming.sink import CounterStore
from tests.conftest import at, change_event, messages, snapshots
from tests.test_counter_job import F2_DIM, F2_ROWS


def land(spark, df, cuts):
    """Write ``df`` as one file per slice of seqs, oldest file first."""
    folder = scratch_path(spark, "test-feed")
    os.makedirs(folder)
    base = time.time() - 100 * len(cuts)
    for i, (lo, hi) in enumerate(cuts):
        part = os.path.join(folder, f"part-{i:03d}")
        df.where(f"seq >= {lo} AND seq < {hi}").coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            os.utime(os.path.join(part, name), (base + 100 * i, base + 100 * i))
    return folder


def f2_messages(spark):
    return messages(spark, [(s, h, change_event(b, k, t, v, table=tb)) for s, h, b, k, t, v, tb in F2_ROWS])


def stream_counters(spark, feed, snaps, **kw):
    store = CounterStore(spark, scratch_path(spark, "test-store"))
    store.initialise()
    job = CounterStreamJob(spark, feed + "/*", lambda: snaps, store, scratch_path(spark, "test-ckpt"), **kw)
    job.run()
    return store, {r.counter_key: r.total for r in store.totals().collect()}


@pytest.mark.parametrize("cuts", [[(0, 100)], [(0, 4), (4, 9), (9, 12), (12, 100)]])
def test_stream_counters_equal_table_counters(spark, cuts):
    msgs = f2_messages(spark)
    snaps = snapshots(spark, F2_DIM)
    feed = land(spark, msgs, cuts)
    store, got = stream_counters(spark, feed, snaps)
    assert got == {"10|1|100": 10, "20|2|100": 0, "30|3|300": -2}
    rejects = {(r.seq, r.reason) for r in store.committed_table("reject").collect()}
    assert rejects == {(6, "unknown_branch"), (13, "bad_value"), (14, "unknown_branch")}


def test_redelivered_batches_count_once(spark):
    msgs = f2_messages(spark)
    feed = land(spark, msgs, [(0, 6), (6, 11), (11, 100)])
    _, got = stream_counters(spark, feed, snapshots(spark, F2_DIM), redeliver=True)
    assert got == {"10|1|100": 10, "20|2|100": 0, "30|3|300": -2}


def test_a_batch_delivered_again_shares_the_dedup_pass(spark):
    cached = []

    class Watched(CounterStreamJob):
        def process(self, batch, batch_id):
            cached.append(batch.storageLevel.useMemory)
            super().process(batch, batch_id)

    feed = land(spark, f2_messages(spark), [(0, 100)])
    store = CounterStore(spark, scratch_path(spark, "test-store"))
    store.initialise()
    snaps = snapshots(spark, F2_DIM)
    Watched(spark, feed + "/*", lambda: snaps, store, scratch_path(spark, "test-ckpt"), redeliver=True).run()
    assert len(cached) >= 2 and all(cached)


def test_refresh_follows_arrival_across_batches(spark):
    rows = [(1, 1, 10, 5), (2, 2, 30, 7), (3, 9, 20, 1), (4, 10, 10, 3), (5, 11, 20, 9), (6, 12, 30, 2)]
    msgs = messages(spark, [(s, h, change_event(b, 100, s, v)) for s, h, b, v in rows])
    snaps = snapshots(spark, {0: [("10", "1"), ("20", "2")], 10: [("10", "2"), ("30", "3")]})
    feed = land(spark, msgs, [(0, 3), (3, 5), (5, 100)])
    _, got = stream_counters(spark, feed, snaps)
    assert got == {"10|1|100": 5, "20|2|100": 1, "10|2|100": 3, "30|3|100": 2}


def test_store_compaction_keeps_totals_and_skips_replays(spark):
    store = CounterStore(spark, scratch_path(spark, "test-store"))
    store.initialise(spark.createDataFrame([("a", 5), ("b", -1)], "counter_key string, total bigint"))

    def deltas(rows):
        return spark.createDataFrame([(k, d, None) for k, d in rows], "counter_key string, delta bigint, last_arrival timestamp")

    assert store.apply_batch("r1", 0, deltas([("a", 2), ("c", 3)]))
    assert store.apply_batch("r1", 1, deltas([("b", 1)]))
    assert not store.apply_batch("r1", 1, deltas([("b", 1)]))
    store.compact()
    assert not store.apply_batch("r1", 0, deltas([("a", 2), ("c", 3)]))
    assert store.apply_batch("r1", 2, deltas([("a", -7)]))
    assert store.apply_batch("r2", 0, deltas([("c", 1)]))
    expected = {"a": 0, "b": 0, "c": 4}
    assert {r.counter_key: r.total for r in store.totals().collect()} == expected
    store.compact()
    assert {r.counter_key: r.total for r in store.totals().collect()} == expected
    # Folded batches have left the read path.
    assert all("/base/" in file for file in store.totals().inputFiles())
    assert store.apply_batch("r2", 1, deltas([("c", 1)]))
    assert {"/batches/run=r2/batch=1/" in file for file in store.totals().inputFiles()} == {True, False}
    assert not any("run=r1" in file for file in store.totals().inputFiles())


def test_windowed_stream_aggregates_equal_table_forms(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from stocktally.plans import reports
    from stocktally.streaming.aggregates import (
        approx_distinct_transactions_hourly_stream,
        hourly_net_movement_stream,
    )

    rows = [(i, at(i * 0.37), "10", "1" if i % 3 else "2", str(i % 7), f"t{i % 11}", (i % 9) - 4, "k") for i in range(1, 60)]
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("branch", T.StringType()), T.StructField("company", T.StringType()),
        T.StructField("sku", T.StringType()), T.StructField("transaction_id", T.StringType()),
        T.StructField("value", T.LongType()), T.StructField("counter_key", T.StringType()),
    ])
    ledger = spark.createDataFrame(rows, schema)
    feed = land(spark, ledger, [(lo, lo + 10) for lo in range(0, 60, 10)])
    for build, table, name in (
        (hourly_net_movement_stream, reports.hourly_net_movement, "hourly"),
        (approx_distinct_transactions_hourly_stream, reports.approx_distinct_transactions_hourly, "distinct"),
    ):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed + "/*")
        out = scratch_path(spark, f"test-{name}")

        def keep(batch, batch_id, out=out):
            batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(out)

        # Update mode: each batch re-emits the windows it changed; the latest
        # emission of a window is its final row (the last hour never closes
        # in append mode on a finite stream).
        q = (build(stream).writeStream.foreachBatch(keep)
             .option("checkpointLocation", scratch_path(spark, "test-agg-ck")).outputMode("update")
             .trigger(availableNow=True).start())
        q.awaitTermination(300)
        emitted = spark.read.parquet(out)
        cols = [c for c in emitted.columns if c != "_batch"]
        key = cols[:1] + ["company"]
        latest = Window.partitionBy(*key).orderBy(F.col("_batch").desc())
        final = emitted.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select(*cols)
        assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in table(ledger).select(*cols).collect())


def test_message_stream_delivers_each_row_once(spark):
    from stocktally.sources import stream_messages

    msgs = f2_messages(spark)
    feed = land(spark, msgs, [(0, 5), (5, 9), (9, 100)])
    out = scratch_path(spark, "test-src")
    q = (stream_messages(spark, feed + "/*", 1).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", scratch_path(spark, "test-src-ck")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = spark.read.parquet(out)
    assert got.count() == msgs.count() and got.exceptAll(msgs).count() == 0


@pytest.mark.parametrize("hours_behind, reason", [(1.5, None), (8, "too_late")])
def test_late_messages_have_one_outcome(spark, hours_behind, reason):
    """Message 5 comes several batches after newer ones."""
    hours = {1: 10, 2: 11, 3: 12, 4: 13, 5: 13 - hours_behind, 6: 14}
    msgs = messages(spark, [(s, h, change_event(10, s, f"t{s}", 1)) for s, h in hours.items()])
    feed = land(spark, msgs, [(s, s + 1) for s in hours])
    store, counters = stream_counters(
        spark, feed, snapshots(spark, F2_DIM), settings=CounterSettings(dedup_state_buckets=1)
    )
    counted = {r.seq for r in store.committed_table("ledger").collect()}
    rejected = {(r.seq, r.reason) for r in store.committed_table("reject").collect()}
    assert counted == set(hours) - ({5} if reason else set())
    assert rejected == ({(5, reason)} if reason else set())
    assert sum(counters.values()) == len(counted)
