"""Message-level reports on the sf0.01 tables against plain Python."""

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from stocktally import jobs

from tests.test_parse_rules import ENVELOPE, python_reading, text

EPOCH = datetime(1970, 1, 1)


def decode(payload):
    """Top-level object of a payload that parses, else None."""
    reason, _ = python_reading(payload)
    if reason == "malformed_json":
        return None
    return json.JSONDecoder().raw_decode(payload.lstrip())[0]


def int_text(v):
    import re

    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2**63) <= n < 2**63 else None


def ms(ts):
    return (ts - EPOCH) // timedelta(milliseconds=1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def msgs(spark, folder):
    return jobs._messages(spark, folder).collect()


@pytest.fixture(scope="module")
def parsed(msgs):
    """Strictly parsed messages: seq -> (row, object, fields)."""
    out = {}
    for r in msgs:
        reason, fields = python_reading(r.payload)
        if reason in (None, "missing_field"):
            out[r.seq] = (r, decode(r.payload), fields)
    return out


def test_envelope_profile_and_drift(spark, folder, msgs):
    counts = defaultdict(int)
    drift = defaultdict(list)
    for r in msgs:
        obj = decode(r.payload)
        if obj is None:
            continue
        for k in set(obj):
            counts[("top", k)] += 1
            if k not in ENVELOPE:
                drift[k].append(r.arrival_ts)
        for scope in ("after", "source"):
            if isinstance(obj.get(scope), dict):
                for k in set(obj[scope]):
                    counts[(scope, k)] += 1
    got = {(r.scope, r.key_name): r.messages for r in jobs.envelope_key_profile(spark, folder).collect()}
    assert got == dict(counts)
    got = {r.key_name: (r.messages, r.first_arrival, r.last_arrival) for r in jobs.schema_drift_keys(spark, folder).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in drift.items()}


def test_op_table_mix_and_late_messages(spark, folder, parsed):
    mix = defaultdict(list)
    late = {}
    for seq, (r, obj, fields) in parsed.items():
        table = text((obj.get("source") or {}).get("table"))
        mix[(table, text(obj.get("op")))].append((r, fields))
        src_ts = (obj.get("source") or {}).get("ts_ms")
        if isinstance(src_ts, str) and src_ts.lstrip("-").isdigit():
            src_ts = int(src_ts)
        if isinstance(src_ts, int) and not isinstance(src_ts, bool):
            lag = ms(r.arrival_ts) - src_ts
            if lag > 3_600_000 or lag < 0:
                late[seq] = (table, fields["branch"] if fields else None, lag)
    got = {(r.source_table, r.op): (r.messages, r.transactions, r.first_arrival, r.last_arrival)
           for r in jobs.op_table_mix(spark, folder).collect()}
    exp = {}
    for k, rows in mix.items():
        txns = {f["transaction_id"] for _, f in rows if f and f["transaction_id"] is not None}
        exp[k] = (len(rows), len(txns), min(r.arrival_ts for r, _ in rows), max(r.arrival_ts for r, _ in rows))
    assert got == exp
    got = {r.seq: (r.source_table, r.branch, r.lag_ms) for r in jobs.late_message_report(spark, folder).collect()}
    assert got == late


def test_delete_events(spark, folder, parsed):
    exp = {}
    for seq, (r, obj, _) in parsed.items():
        if obj.get("op") == "d":
            before = obj.get("before") if isinstance(obj.get("before"), dict) else {}
            exp[seq] = tuple(text(before.get(k)) for k in ("branch_id_no", "sku_no", "transaction_id", "value"))
    got = {r.seq: (r.branch, r.sku, r.transaction_id, r.value) for r in jobs.delete_events_report(spark, folder).collect()}
    assert got == exp


def test_hot_branch_share(spark, folder, parsed):
    counts = defaultdict(int)
    for _, (_, _, fields) in parsed.items():
        if fields and all(v is not None for v in fields.values()):
            counts[fields["branch"]] += 1
    total = sum(counts.values())
    order = sorted(counts, key=lambda b: (-counts[b], b.encode()))
    got = {r.branch: (r.messages, r.share, r.rank) for r in jobs.hot_branch_share(spark, folder).collect()}
    assert got == {b: (counts[b], counts[b] / total, i + 1) for i, b in enumerate(order)}


def test_update_value_drift(spark, folder, parsed):
    ledger = jobs.counter_run(spark, folder).ledger.collect()
    exp = {}
    for r in ledger:
        _, obj, _ = parsed[r.seq]
        if obj.get("op") == "u":
            before = obj.get("before") if isinstance(obj.get("before"), dict) else {}
            b = int_text(text(before.get("value")))
            exp[r.seq] = (r.counter_key, r.value, b, None if b is None else r.value - b)
    got = {r.seq: (r.counter_key, r.after_value, r.before_value, r.difference) for r in jobs.update_value_drift(spark, folder).collect()}
    assert got == exp


def test_lookup_miss_report(spark, folder):
    looked = {r.request_id: r.total for r in jobs.counter_lookup(spark, folder).collect()}
    reqs = jobs._requests(spark, folder).collect()
    exp = {}
    for r in reqs:
        if looked[r.request_id] is not None:
            continue
        k = r.counter_key
        if k is None or k == "":
            reason = "empty"
        elif k != k.strip(" \t\n\r\f\v"):
            reason = "padded"
        elif "|" not in k:
            reason = "separator"
        else:
            reason = "unknown"
        exp[r.request_id] = (r.client, reason)
    got = {r.request_id: (r.client, r.reason) for r in jobs.lookup_miss_report(spark, folder).collect()}
    assert got == exp


def test_unknown_branch_recovery(spark, folder):
    run = jobs.counter_run(spark, folder)
    unknown = run.unknown_branch.collect()
    reads = defaultdict(dict)
    for r in run.clean_dimension.collect():
        reads[r.snapshot_ts][r.branch_id] = r.cpy_id
    exp = {}
    for u in unknown:
        later = sorted(ts for ts in reads if ts > u.snapshot_ts and u.branch in reads[ts])
        if later:
            exp[u.seq] = (u.branch, later[0], reads[later[0]][u.branch])
    got = {r.seq: (r.branch, r.first_match_ts, r.cpy_id) for r in jobs.unknown_branch_recovery(spark, folder).collect()}
    assert got == exp


def test_line_loss_and_suppressed(spark, folder):
    run = jobs.counter_run(spark, folder)
    rows = sorted(run.filtered.collect(), key=lambda r: (r.arrival_ts, r.seq))
    last_kept, owner = {}, {}
    kept = set()
    for r in rows:
        k = r.transaction_id
        if k not in last_kept or r.arrival_ts >= last_kept[k].arrival_ts + timedelta(hours=10):
            last_kept[k] = r
            kept.add(r.seq)
        owner[r.seq] = last_kept[k]
    sup = {r.seq: (r.transaction_id, r.kept_seq, r.lag_ms) for r in jobs.dedup_suppressed(spark, folder).collect()}
    assert sup == {r.seq: (r.transaction_id, owner[r.seq].seq, (r.arrival_ts - owner[r.seq].arrival_ts) // timedelta(milliseconds=1))
                   for r in rows if r.seq not in kept}
    per = defaultdict(list)
    for r in rows:
        per[r.transaction_id].append(r)
    exp = {}
    for t, rs in per.items():
        skus = {r.sku for r in rs}
        if len(skus) >= 2:
            dropped = [r for r in rs if r.seq not in kept]
            exp[t] = (len(skus), len({r.sku for r in rs if r.seq in kept}), len(dropped),
                      sum(v for v in (int_text(r.value) for r in dropped) if v is not None))
    got = {r.transaction_id: (r.skus, r.counted_skus, r.dropped_rows, r.dropped_value) for r in jobs.transaction_line_loss(spark, folder).collect()}
    assert got == exp


def test_reject_counts_and_throughput(spark, folder, msgs):
    run = jobs.counter_run(spark, folder)
    rejects = run.rejects.collect()
    ledger = run.ledger.collect()
    arrival = {r.seq: r for r in msgs}
    hour = lambda ts: ts.replace(minute=0, second=0, microsecond=0)
    minute = lambda ts: ts.replace(second=0, microsecond=0)
    groups = defaultdict(list)
    for r in rejects:
        groups[(hour(arrival[r.seq].arrival_ts), r.reason)].append(arrival[r.seq].payload)
    got = {(r.hour, r.reason): (r.rejects, r.distinct_payloads) for r in jobs.reject_reason_counts(spark, folder).collect()}
    assert got == {k: (len(v), len({p for p in v if p is not None})) for k, v in groups.items()}
    counts = defaultdict(lambda: [0, 0, 0])
    for r in msgs:
        counts[minute(r.arrival_ts)][0] += 1
    for r in ledger:
        counts[minute(r.arrival_ts)][1] += 1
    for r in rejects:
        counts[minute(arrival[r.seq].arrival_ts)][2] += 1
    got = {r.minute: (r.messages, r.counted, r.rejected, r.other) for r in jobs.stream_throughput(spark, folder).collect()}
    assert got == {m: (a, b, c, a - b - c) for m, (a, b, c) in counts.items()}
