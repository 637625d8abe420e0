"""Replay of quarantined messages against a fold over them in plain Python."""

import json
import random

from stocktally.plans.backfill import CounterRun
from stocktally.plans.replay import apply_replay, replay_rejects
from stocktally.settings import scratch_path
from stocktally.streaming.sink import CounterStore
from tests.conftest import change_event, messages, snapshots

READS = {0: [("10", "1"), ("40", "5")], 20: [("10", "1"), ("20", "2")], 40: [("10", "1"), ("20", "3")]}


def made_up_feed(rnd):
    rows = []
    for seq in range(1, 160):
        event = json.loads(change_event(rnd.choice([10, 20, 30, 40]), 1, rnd.randrange(7), rnd.choice([1, 2, 1.5])))
        kind = rnd.randrange(6)
        if kind == 0:
            event["source"]["table"] = "AUDIT_LOG"
        if kind <= 2:
            event["ts_us"] = 1  # a key that the strict parser does not know
        if kind == 3 and rnd.random() < 0.3:
            event["after"] = None
        rows.append((seq, rnd.randrange(0, 60), json.dumps(event)))
    return rows + [(160, 5, "{broken"), (161, 6, None)]


def expected(rows, kept, rejected):
    """``kept``: seqs that the first run's dedup kept; ``rejected``: those in quarantine."""
    by_seq = {seq: (hour, payload) for seq, hour, payload in rows}
    times, out = {}, {}

    def fields(seq):
        after = json.loads(by_seq[seq][1])["after"]
        return str(after["branch_id_no"]), str(after["transaction_id"]), after["value"]

    for seq in kept:
        times.setdefault(fields(seq)[1], []).append(by_seq[seq][0])
    for seq in sorted(rejected, key=lambda s: (by_seq[s][0], s)):
        hour, payload = by_seq[seq]
        try:
            event = json.loads(payload or "")
        except ValueError:
            out[seq] = ("malformed_json", None, None)
            continue
        if event["after"] is None:
            out[seq] = ("missing_field", None, None)
            continue
        if event["source"]["table"] != "TRANSACTION_DETAIL":
            out[seq] = ("filtered", None, None)
            continue
        branch, txn, value = fields(seq)
        if seq not in kept:
            if any(abs(hour - t) < 10 for t in times.get(txn, [])):
                out[seq] = ("duplicate", None, None)
                continue
            times.setdefault(txn, []).append(hour)
        in_force = max(r for r in READS if r <= hour)
        company = next((dict(READS[r])[branch] for r in sorted(READS) if r >= in_force and branch in dict(READS[r])), None)
        if company is None:
            out[seq] = ("unknown_branch", None, None)
        elif company not in ("1", "2", "3"):
            out[seq] = ("route_1", None, None)
        elif value == 1.5:
            out[seq] = ("bad_value", None, None)
        else:
            out[seq] = ("counted", f"{branch}|{company}|1", value)
    return out


def test_replay_recovers_what_a_fold_recovers_and_counts_it_once(spark):
    rows = made_up_feed(random.Random(5))
    run = CounterRun(messages(spark, rows), snapshots(spark, READS))
    replayed = replay_rejects(run)
    got = {r.seq: (r.outcome, r.counter_key, r.delta) for r in replayed.collect()}
    rejected = [r.seq for r in run.rejects.collect()]
    assert got == expected(rows, {r.seq for r in run.kept.collect()}, rejected)
    assert {"counted", "duplicate", "filtered", "unknown_branch", "bad_value"} <= {o for o, _, _ in got.values()}

    store = CounterStore(spark, scratch_path(spark, "test-store"))
    store.initialise(run.counters)
    before = {r.counter_key: r.total for r in store.totals().collect()}
    assert apply_replay(store, replayed) and not apply_replay(store, replayed)
    for _, key, delta in got.values():
        if key:
            before[key] = before.get(key, 0) + delta
    assert {r.counter_key: r.total for r in store.totals().collect()} == before
    assert {r.seq for r in store.committed_table("reject").collect()} == {
        seq for seq, (outcome, _, _) in got.items() if outcome not in ("counted", "duplicate", "filtered", "route_1")
    }
