from datetime import date, timedelta

from pyspark.sql import functions as F

from stocktally.plans import forecast, outliers
from tests.conftest import at


def test_forecast_learns_a_steady_key_and_shrinks_noise(spark):
    start = date(2026, 11, 2)
    rows = []
    for d in range(14):
        day = start + timedelta(days=d)
        rows.append(("steady", day, -5))
        if d % 5 == 0:
            rows.append(("rare", day, 40 if d % 10 == 0 else -40))
    daily = spark.createDataFrame(rows, "counter_key string, day date, net long")
    out = {(r.counter_key, r.day): r.forecast for r in forecast.daily_movement_forecast(daily, start).collect()}
    assert set(out) == {(k, start + timedelta(days=d)) for k in ("steady", "rare") for d in (12, 13)}
    assert out[("steady", start + timedelta(days=12))] == -5.0
    assert abs(out[("rare", start + timedelta(days=13))]) < 40


def test_outlier_model_flags_a_keying_error(spark):
    rows = [(i, "10|1|7", "10", "7", at(i), -2 - (i % 3)) for i in range(40)]
    rows.append((99, "10|1|7", "10", "7", at(50), -2000))  # made-up keying error
    ledger = spark.createDataFrame(rows, "seq long, counter_key string, branch string, sku string, arrival_ts timestamp, value long")
    flagged = {r.seq for r in outliers.movement_outliers(ledger).collect()}
    assert flagged == {99}


def test_lookup_as_of_matches_brute_force(spark):
    import random

    from stocktally.plans.reports import lookup_as_of

    rnd = random.Random(5)
    keys = ["1|1|1", "1|1|2", "2|3|9"]
    ledger_rows = [(i, rnd.choice(keys), at(rnd.randrange(0, 72)), rnd.randrange(-5, 6)) for i in range(200)]
    store_rows = [("1|1|1", 100), ("9|9|9", -3)]
    req_rows = [(i, at(rnd.randrange(-2, 80)), rnd.choice(keys + ["9|9|9", " 1|1|1", None, "", "7|7|7"])) for i in range(120)]
    ledger = spark.createDataFrame(ledger_rows, "seq long, counter_key string, arrival_ts timestamp, value long")
    store = spark.createDataFrame(store_rows, "counter_key string, total long")
    requests = spark.createDataFrame(req_rows, "request_id long, request_ts timestamp, counter_key string")
    got = {r.request_id: r.total for r in lookup_as_of(requests, ledger, store).collect()}
    stored = dict(store_rows)
    for rid, ts, key in req_rows:
        moves = [v for _, k, t, v in ledger_rows if k == key and t <= ts]
        expected = None
        if key is not None and (key in stored or moves):
            expected = stored.get(key, 0) + sum(moves)
        assert got[rid] == expected, (rid, key)


def test_utc_buckets_ignore_session_time_zone(spark):
    from datetime import datetime

    from stocktally.functions.time import utc_date, utc_trunc

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(1793576400000000,)], "us long").selectExpr("timestamp_micros(us) AS ts")
        r = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_trunc("hour", "ts")).alias("h")).first()
        # 2026-11-01 23:40:00 UTC is already 2026-11-02 05:10 in Kolkata
        assert r.d == date(2026, 11, 1)
        assert datetime(1970, 1, 1) + timedelta(microseconds=r.h) == datetime(2026, 11, 1, 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_counter_reconciliation_lists_only_differences(spark):
    from stocktally.plans.reports import counter_reconciliation

    live = spark.createDataFrame([("a", 1), ("b", 2), ("c", 0)], "counter_key string, total bigint")
    back = spark.createDataFrame([("a", 1), ("b", 3), ("d", 4)], "counter_key string, total bigint")
    got = {r.counter_key: (r.live_total, r.backfill_total, r.difference) for r in counter_reconciliation(live, back).collect()}
    assert got == {"b": (2, 3, -1), "c": (0, None, 0), "d": (None, 4, -4)}
