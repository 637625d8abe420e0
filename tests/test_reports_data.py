"""Reports on the sf0.01 tables against plain Python over the same ledger."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from stocktally import jobs
from stocktally.plans import reports


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def run(spark, folder):
    return jobs.counter_run(spark, folder)


@pytest.fixture(scope="module")
def ledger(run):
    return run.ledger.collect()


def test_totals_by_company(run, ledger):
    got = {r.company: r for r in reports.totals_by_company(run.ledger).collect()}
    exp = defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in ledger:
        e = exp[r.company]
        e[0] += r.value
        e[1] += max(r.value, 0)
        e[2] += min(r.value, 0)
        e[3] += 1
        e[4].add(r.branch)
    assert set(got) == set(exp)
    for c, e in exp.items():
        g = got[c]
        assert (g.net, g.inbound, g.outbound, g.movements, g.branches) == (e[0], e[1], e[2], e[3], len(e[4]))
        assert g.net == g.inbound + g.outbound


def test_totals_by_branch_and_sku(run, ledger):
    by_branch = {(r.branch, r.company): r for r in reports.totals_by_branch(run.ledger).collect()}
    by_sku = {r.sku: r for r in reports.totals_by_sku(run.ledger).collect()}
    eb = defaultdict(list)
    es = defaultdict(list)
    for r in ledger:
        eb[(r.branch, r.company)].append(r)
        es[r.sku].append(r)
    assert set(by_branch) == set(eb) and set(by_sku) == set(es)
    for k, rows in eb.items():
        g = by_branch[k]
        assert (g.net, g.movements, g.skus, g.counters) == (
            sum(x.value for x in rows), len(rows), len({x.sku for x in rows}), len({x.counter_key for x in rows}))
    for k, rows in es.items():
        g = by_sku[k]
        assert (g.net, g.movements, g.branches, g.last_arrival) == (
            sum(x.value for x in rows), len(rows), len({x.branch for x in rows}), max(x.arrival_ts for x in rows))


def test_daily_hourly_and_sliding(run, ledger):
    daily = {(r.day, r.counter_key): (r.net, r.movements, r.transactions) for r in reports.daily_net_movement(run.ledger).collect()}
    ed = defaultdict(list)
    for r in ledger:
        ed[(r.arrival_ts.date(), r.counter_key)].append(r)
    assert daily == {k: (sum(x.value for x in v), len(v), len({x.transaction_id for x in v})) for k, v in ed.items()}

    hourly = {(r.window_start, r.company): (r.window_end, r.net, r.movements) for r in reports.hourly_net_movement(run.ledger).collect()}
    eh = defaultdict(list)
    for r in ledger:
        eh[(r.arrival_ts.replace(minute=0, second=0, microsecond=0), r.company)].append(r.value)
    assert hourly == {k: (k[0] + timedelta(hours=1), sum(v), len(v)) for k, v in eh.items()}

    sliding = {(r.window_start, r.branch): (r.movements, r.net) for r in reports.sliding_movement_rate(run.ledger).collect()}
    es = defaultdict(list)
    for r in ledger:
        t = r.arrival_ts
        q = t.replace(minute=(t.minute // 15) * 15, second=0, microsecond=0)
        for i in range(4):
            es[(q - timedelta(minutes=15 * i), r.branch)].append(r.value)
    assert sliding == {k: (len(v), sum(v)) for k, v in es.items()}


def test_sku_velocity_and_collisions(run, ledger):
    got = {r.sku: r for r in reports.sku_velocity(run.ledger).collect()}
    per = defaultdict(list)
    for r in ledger:
        per[r.sku].append(r)
    exp = {s: rows for s, rows in per.items() if any(x.value < 0 for x in rows)}
    assert set(got) == set(exp)
    for s, rows in exp.items():
        issued = -sum(x.value for x in rows if x.value < 0)
        days = len({x.arrival_ts.date() for x in rows})
        assert (got[s].issued, got[s].active_days) == (issued, days)
        assert math.isclose(got[s].per_day, issued / days)
    coll = {r.counter_key: (r.triples, r.total) for r in reports.counter_key_collisions(run.ledger).collect()}
    ec = defaultdict(list)
    for r in ledger:
        if r.counter_key.count("|") > 2:
            ec[r.counter_key].append(r)
    assert coll == {k: (len({(x.branch, x.company, x.sku) for x in v}), sum(x.value for x in v)) for k, v in ec.items()}


def test_top_movers(run):
    totals = [(r.counter_key, r.total) for r in run.counters.collect()]
    exp = sorted(totals, key=lambda kv: (-abs(kv[1]), kv[0].encode()))[:100]
    got = [(r.rank, r.counter_key, r.total) for r in reports.top_movers(run.counters).orderBy("rank").collect()]
    assert got == [(i + 1, k, t) for i, (k, t) in enumerate(exp)]


def test_history_first_negative_and_merge_law(spark, folder, run, ledger):
    store = jobs._store(spark, folder)
    stored = {r.counter_key: r.total for r in store.collect()}
    hist = reports.running_counter_history(run.ledger, store).collect()
    exp_running = {}
    level = {}
    first_neg, low, final = {}, {}, {}
    for r in sorted(ledger, key=lambda x: (x.arrival_ts, x.seq)):
        level[r.counter_key] = level.get(r.counter_key, stored.get(r.counter_key, 0)) + r.value
        exp_running[r.seq] = level[r.counter_key]
        k = r.counter_key
        low[k] = min(low.get(k, level[k]), level[k])
        final[k] = level[k]
        if level[k] < 0 and k not in first_neg:
            first_neg[k] = (r.seq, r.arrival_ts)
    assert {r.seq: r.running_total for r in hist} == exp_running
    merged = {r.counter_key: r.total for r in jobs.counter_store_merge(spark, folder).collect()}
    assert all(merged[k] == v for k, v in final.items())
    fn = {r.counter_key: r for r in reports.first_negative_time(spark.createDataFrame(hist)).collect()}
    assert set(fn) == set(first_neg)
    for k, (seq, ts) in first_neg.items():
        assert (fn[k].first_negative_seq, fn[k].first_negative_ts, fn[k].min_total, fn[k].final_total) == (seq, ts, low[k], final[k])


def test_counter_as_of(spark, folder, run, ledger):
    t = datetime(2026, 11, 9)
    got = {r.counter_key: r.total for r in jobs.counter_as_of(spark, folder).collect()}
    exp = {r.counter_key: r.total for r in jobs._store(spark, folder).collect()}
    for r in ledger:
        if r.arrival_ts <= t:
            exp[r.counter_key] = exp.get(r.counter_key, 0) + r.value
    assert got == exp


def test_sketches_within_bounds(run, ledger):
    skus = defaultdict(set)
    for r in ledger:
        skus[r.branch].add(r.sku)
    got = {r.branch: r.approx_skus for r in reports.approx_distinct_skus_per_branch(run.ledger).collect()}
    assert set(got) == set(skus)
    assert all(abs(got[b] - len(s)) <= 0.05 * len(s) and got[b] >= 1 for b, s in skus.items())
    days = defaultdict(set)
    for r in ledger:
        days[r.arrival_ts.date()].add(r.counter_key)
    card = {r.day: r for r in reports.approx_counter_cardinality(run.ledger).collect()}
    seen = set()
    for d in sorted(days):
        seen |= days[d]
        assert abs(card[d].approx_keys - len(days[d])) <= 0.05 * len(days[d])
        assert abs(card[d].approx_keys_to_date - len(seen)) <= 0.05 * len(seen)
    counts = defaultdict(int)
    for r in ledger:
        counts[r.sku] += 1
    n = len(ledger)
    hh = {r.sku: r.approx_movements for r in reports.heavy_hitter_skus(run.ledger).collect()}
    assert {s for s, c in counts.items() if c >= 0.005 * n} <= set(hh)
    assert all(counts[s] >= 0.0025 * n and abs(v - counts[s]) <= 0.001 * n for s, v in hh.items())


def test_lag_quantiles_rank_law(spark, folder):
    parsed = jobs.cdc_parse(spark, folder).where("source_ts_ms IS NOT NULL AND source_table IS NOT NULL").collect()
    lags = defaultdict(list)
    for r in parsed:
        ms = (r.arrival_ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        lags[r.source_table].append(ms - r.source_ts_ms)
    got = {r.source_table: r for r in jobs.arrival_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for t, values in lags.items():
        values.sort()
        n = len(values)
        assert got[t].messages == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_dedup_and_dimension_laws(run):
    filtered = {r.seq for r in run.filtered.collect()}
    kept = {r.seq for r in run.kept.collect()}
    suppressed = {r.seq for r in reports.dedup_suppressed(run.duplicates).collect()}
    assert kept | suppressed == filtered and not (kept & suppressed)
    enriched = {r.seq for r in run.enriched.collect()}
    unknown = {r.seq for r in run.unknown_branch.collect()}
    assert enriched | unknown == kept and not (enriched & unknown)
    cov = reports.dimension_coverage(run.assigned, run.clean_dimension).collect()
    assert sum(r.movements for r in cov) == len(kept)
    assert sum(r.matched for r in cov) == len(enriched)
    assert all(r.movements == r.matched + r.unknown_branch for r in cov)


def test_split_counters(run, ledger):
    got = {(r.branch, r.sku): r for r in reports.split_counters(run.ledger).collect()}
    per = defaultdict(lambda: defaultdict(int))
    n = defaultdict(int)
    for r in ledger:
        per[(r.branch, r.sku)][r.company] += r.value
        n[(r.branch, r.sku)] += 1
    exp = {k: v for k, v in per.items() if len(v) >= 2}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k].companies == sorted(v) and got[k].counters == len(v) and got[k].movements == n[k]
        assert dict(got[k].net_by_company) == dict(v)
