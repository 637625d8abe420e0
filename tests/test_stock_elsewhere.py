"""Where else a SKU is in stock, against a plain search of the store."""

import os

from stocktally import jobs
from stocktally.plans.reports import stock_elsewhere


def test_ties_other_companies_and_odd_keys(spark):
    store = spark.createDataFrame(
        [("1|1|a", 0), ("2|1|a", 5), ("10|1|a", 5), ("3|2|a", 9), ("4|1|b|c", 7), ("5|1", 8), ("6|1|d", 2)],
        "counter_key string, total long",
    )
    asked = ["1|1|a", "2|1|a", "9|1|b|c", "6|1|x", "7|1|d", "7|1|d", "5|1", None, " 7|1|a"]
    requests = spark.createDataFrame(list(enumerate(asked)), "request_id long, counter_key string")
    got = {r[0]: (r[1], r[2]) for r in stock_elsewhere(requests, store).collect()}
    assert got == {
        0: ("10", 5), 2: ("4", 7), 3: (None, None), 4: ("6", 2), 5: ("6", 2), 8: ("10", 5),
    }


def test_tables_equal_a_plain_search(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    store = {r.counter_key: r.total for r in jobs.counter_store_merge(spark, folder).collect()}
    split = {k: k.split("|", 2) for k in store if k.count("|") >= 2}
    expected = {}
    for r in jobs._requests(spark, folder).collect():
        if r.counter_key and r.counter_key.count("|") >= 2 and store.get(r.counter_key, 0) <= 0:
            branch, *rest = r.counter_key.split("|", 2)
            others = [(-store[k], b) for k, (b, *other) in split.items() if other == rest and b != branch and store[k] > 0]
            least = min(others, default=None)
            expected[r.request_id] = (least[1], -least[0]) if least else (None, None)
    got = {r.request_id: (r.other_branch, r.other_total) for r in jobs.stock_elsewhere(spark, folder).collect()}
    assert got == expected and any(b for b, _ in got.values())
