"""The dedup of micro-batches against a fold over all rows, on made-up movements."""

import random

from stocktally.settings import CounterSettings
from stocktally.streaming.batch_dedup import KEY, Memory, kept_of_batch, still_needed
from tests.conftest import at


def test_batches_keep_what_a_fold_over_all_rows_keeps(spark):
    rng = random.Random(3)
    hours = sorted(rng.randrange(0, 600) / 10 for _ in range(150))
    rows = [(seq, at(hour), f"t{rng.randrange(8)}") for seq, hour in enumerate(hours)]
    last, expected = {}, []
    for seq, arrival, key in rows:
        if key not in last or (arrival - last[key]).total_seconds() >= 36_000:
            last[key] = arrival
            expected.append(seq)
    settings, memory, got = CounterSettings(), Memory(), []
    for start in range(0, 150, 50):
        # Each row comes twice.
        batch = spark.createDataFrame(rows[start : start + 50] * 2, f"seq long, arrival_ts timestamp, {KEY} string")
        plan = kept_of_batch(batch, memory, settings, 100)
        assert "Pandas" not in plan._jdf.queryExecution().toString()
        kept = plan.collect()
        got += [row.seq for row in kept]
        held = [(row[KEY], round(row.arrival_ts.timestamp() * 1_000_000)) for row in kept]
        held += [tuple(row) for row in memory.held.collect()] if memory.held is not None else []
        newest = batch.selectExpr("max(unix_micros(arrival_ts))").first()[0]
        memory = still_needed(spark.createDataFrame(held, f"{KEY} string, kept_us long"), newest, settings)
    assert sorted(got) == expected
    assert 0 < memory.held.count() < len(expected)
