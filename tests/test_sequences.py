import random

import pandas as pd

from stocktally.operators import sequences
from tests.conftest import at


def test_running_sum_matches_pandas(spark):
    rnd = random.Random(7)
    rows = [(i, f"k{rnd.randrange(4)}", at(rnd.uniform(0, 100)), rnd.randrange(-5, 6)) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, key string, arrival_ts timestamp, value long")
    got = {r.seq: r.running for r in sequences.running_sum(df, "key", "value").collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "key", "arrival_ts", "value"]).sort_values(["arrival_ts", "seq"])
    pdf["running"] = pdf.groupby("key")["value"].cumsum()
    assert got == dict(zip(pdf["seq"], pdf["running"]))


def test_sessions_match_brute_force(spark):
    rnd = random.Random(11)
    rows = [(i, f"b{rnd.randrange(3)}", rnd.choice([0, 0.5, 1.0, 2.0, 2.5, 3.0, 7.0, 30.0]) + rnd.randrange(0, 90)) for i in range(300)]
    rows.append((1000, "b0", 0.0))
    rows.append((1001, "b0", 2.0))  # exactly the gap after the previous one stays in the session
    df = spark.createDataFrame([(s, b, at(h)) for s, b, h in rows], "seq long, branch string, arrival_ts timestamp")
    got = {(r.branch, r.session_start, r.session_end, r.movements) for r in sequences.sessions(df, "branch", 2 * 3600 * 10**6).collect()}
    expected = set()
    for b in {r[1] for r in rows}:
        times = sorted((h, s) for s, bb, h in rows if bb == b)
        start, prev, n = times[0][0], times[0][0], 1
        for h, _ in times[1:]:
            if h - prev > 2:
                expected.add((b, at(start), at(prev), n))
                start, n = h, 0
            prev = h
            n += 1
        expected.add((b, at(start), at(prev), n))
    assert got == expected
