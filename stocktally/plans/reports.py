"""Reports over the counter job's stages: ledger, rejects, store, messages.

Every function maps DataFrames to a DataFrame with built-in expressions;
aggregations are partial (map-side) before their shuffle, and ordered work
per key goes through :mod:`stocktally.operators.sequences` so that a hot key
is split by day.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktally.functions.totals import exact_sum
from stocktally.functions.envelope import (
    RAW_ENVELOPE_SCHEMA,
    JSON_OPTIONS,
    bigint_text,
    epoch_ms,
    split_counter_key,
)
from stocktally.functions.time import utc_date, utc_trunc
from stocktally.operators import sequences
from stocktally.operators.dimension import clean_snapshots_lenient
from stocktally.settings import ENVELOPE_KEYS

# --- totals over the ledger -------------------------------------------------


def totals_by_branch(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("branch", "company").agg(
        F.sum("value").cast("bigint").alias("net"),
        F.count(F.lit(1)).alias("movements"),
        F.countDistinct("sku").alias("skus"),
        F.countDistinct("counter_key").alias("counters"),
    )


def totals_by_company(ledger: DataFrame) -> DataFrame:
    v = F.col("value")
    return ledger.groupBy("company").agg(
        F.sum(v).cast("bigint").alias("net"),
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0)).cast("bigint").alias("inbound"),
        F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0)).cast("bigint").alias("outbound"),
        F.count(F.lit(1)).alias("movements"),
        F.countDistinct("branch").alias("branches"),
    )


def totals_by_sku(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("sku").agg(
        F.sum("value").cast("bigint").alias("net"),
        F.count(F.lit(1)).alias("movements"),
        F.countDistinct("branch").alias("branches"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def daily_net_movement(ledger: DataFrame) -> DataFrame:
    return (
        ledger.withColumn("day", utc_date("arrival_ts"))
        .groupBy("day", "counter_key")
        .agg(
            F.sum("value").cast("bigint").alias("net"),
            F.count(F.lit(1)).alias("movements"),
            F.countDistinct("transaction_id").alias("transactions"),
        )
    )


def hourly_net_movement(ledger: DataFrame) -> DataFrame:
    w = F.window("arrival_ts", "1 hour")
    return (
        ledger.groupBy(w.alias("w"), "company")
        .agg(F.sum("value").cast("bigint").alias("net"), F.count(F.lit(1)).alias("movements"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "company",
            "net",
            "movements",
        )
    )


def sliding_movement_rate(ledger: DataFrame) -> DataFrame:
    w = F.window("arrival_ts", "1 hour", "15 minutes")
    return (
        ledger.groupBy(w.alias("w"), "branch")
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("value").cast("bigint").alias("net"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "branch",
            "movements",
            "net",
        )
    )


def sku_velocity(ledger: DataFrame) -> DataFrame:
    v = F.col("value")
    out = ledger.groupBy("sku").agg(
        (-F.sum(F.when(v < 0, v))).cast("bigint").alias("issued"),
        F.countDistinct(utc_date("arrival_ts")).alias("active_days"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return out.where(F.col("issued").isNotNull()).select(
        "sku",
        "issued",
        "active_days",
        (F.col("issued") / F.col("active_days")).cast("double").alias("per_day"),
        "first_arrival",
        "last_arrival",
    )


def counter_key_collisions(ledger: DataFrame, separator: str = "|") -> DataFrame:
    parts = F.size(F.split(F.col("counter_key"), _regex_quote(separator), -1)) - 1
    return (
        ledger.where(parts > 2)
        .groupBy("counter_key")
        .agg(
            F.countDistinct("branch", "company", "sku").alias("triples"),
            F.sum("value").cast("bigint").alias("total"),
        )
    )


def split_counters(ledger: DataFrame) -> DataFrame:
    """Branch and SKU pairs whose movements were counted under two or more
    company keys -- the branch moved company between reads of the branch
    view, so its stock is split over several counters that store
    applications must add up.

    One row per such (branch, sku): companies (sorted), counters, movements
    and the net per company as a map.
    """
    per = ledger.groupBy("branch", "sku", "company").agg(
        F.sum("value").cast("bigint").alias("_net"), F.count(F.lit(1)).alias("_n")
    )
    return (
        per.groupBy("branch", "sku")
        .agg(
            F.array_sort(F.collect_list("company")).alias("companies"),
            F.count(F.lit(1)).alias("counters"),
            F.sum("_n").alias("movements"),
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("company", "_net")))).alias("net_by_company"),
        )
        .where(F.col("counters") >= 2)
    )


def counter_reconciliation(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Keys whose live store total differs from a backfill of the same
    messages: ``counter_key, live_total, backfill_total, difference``
    (a missing side counts as null).  Empty when the live job counted every
    message exactly once."""
    a = live.select("counter_key", F.col("total").alias("live_total"))
    b = backfill.select("counter_key", F.col("total").alias("backfill_total"))
    both = a.join(b, "counter_key", "full")
    return both.where(~F.col("live_total").eqNullSafe(F.col("backfill_total"))).select(
        "counter_key",
        "live_total",
        "backfill_total",
        (F.coalesce(F.col("live_total"), F.lit(0)) - F.coalesce(F.col("backfill_total"), F.lit(0))).alias("difference"),
    )


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def top_movers(counters: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` keys with the largest absolute total (ties by key)."""
    top = counters.orderBy(F.abs("total").desc(), F.col("counter_key").asc()).limit(k)
    w = Window.orderBy(F.abs("total").desc(), F.col("counter_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "counter_key", "total")


# --- store ------------------------------------------------------------------


def key_deltas(ledger: DataFrame) -> DataFrame:
    """Per-key delta and last counted arrival, the input of a store merge."""
    return ledger.groupBy("counter_key").agg(
        exact_sum(F.col("value")).alias("delta"), F.max("arrival_ts").alias("last_arrival")
    )


def negative_stock_keys(store: DataFrame, separator: str = "|") -> DataFrame:
    branch, company, sku = split_counter_key(F.col("counter_key"), separator)
    return store.where(F.col("total") < 0).select(
        "counter_key", "total", branch.alias("branch"), company.alias("company"), sku.alias("sku")
    )


def counter_store_diff(store: DataFrame, counters: DataFrame) -> DataFrame:
    old = store.select("counter_key", F.col("total").alias("old_total"))
    return counters.join(old, "counter_key", "left").select(
        "counter_key",
        "old_total",
        (F.coalesce(F.col("old_total"), F.lit(0)) + F.col("total")).cast("bigint").alias("new_total"),
        F.col("total").alias("delta"),
    )


def counter_as_of(store: DataFrame, ledger: DataFrame, as_of: datetime) -> DataFrame:
    until = ledger.where(F.col("arrival_ts") <= F.lit(as_of).cast("timestamp"))
    moved = until.groupBy("counter_key").agg(F.sum("value").alias("_moved"))
    return store.select("counter_key", "total").join(moved, "counter_key", "full").select(
        "counter_key",
        (F.coalesce(F.col("total"), F.lit(0)) + F.coalesce(F.col("_moved"), F.lit(0))).cast("bigint").alias("total"),
    )


def running_counter_history(ledger: DataFrame, store: DataFrame) -> DataFrame:
    hist = sequences.running_sum(
        ledger.select("seq", "counter_key", "arrival_ts", "value"), "counter_key", "value"
    )
    stored = store.select("counter_key", F.col("total").alias("_stored"))
    return hist.join(stored, "counter_key", "left").select(
        "seq",
        "counter_key",
        "arrival_ts",
        "value",
        (F.coalesce(F.col("_stored"), F.lit(0)) + F.col("running")).cast("bigint").alias("running_total"),
    )


def first_negative_time(history: DataFrame) -> DataFrame:
    neg = F.col("running_total") < 0
    out = history.groupBy("counter_key").agg(
        F.min(F.when(neg, F.struct("arrival_ts", "seq"))).alias("_first"),
        F.min("running_total").alias("min_total"),
        F.max(F.struct("arrival_ts", "seq", "running_total")).alias("_last"),
    )
    return out.where(F.col("_first").isNotNull()).select(
        "counter_key",
        F.col("_first.seq").alias("first_negative_seq"),
        F.col("_first.arrival_ts").alias("first_negative_ts"),
        "min_total",
        F.col("_last.running_total").alias("final_total"),
    )


def lookup_as_of(requests: DataFrame, ledger: DataFrame, store: DataFrame) -> DataFrame:
    """Each request's key total as it stood at ``request_ts``.

    Requests are merged into the key's movement sequence (a movement at the
    same instant counts first) and read the running sum there.
    """
    moves = ledger.select(
        "counter_key",
        F.col("arrival_ts").alias("_ts"),
        F.lit(0).alias("_kind"),
        F.col("seq").alias("_ord"),
        F.col("value").alias("_v"),
        F.lit(1).alias("_c"),
    )
    asks = requests.where(F.col("counter_key").isNotNull()).select(
        "counter_key",
        F.col("request_ts").alias("_ts"),
        F.lit(1).alias("_kind"),
        F.col("request_id").alias("_ord"),
        F.lit(0).cast("bigint").alias("_v"),
        F.lit(0).alias("_c"),
    )
    both = moves.unionByName(asks)
    seen = sequences.running_sum(
        both, "counter_key", ["_v", "_c"], order=("_ts", "_kind", "_ord"), time_col="_ts", out=["_sum", "_cnt"]
    )
    answered = seen.where(F.col("_kind") == 1).select(
        F.col("_ord").alias("request_id"), "counter_key", "_sum", "_cnt"
    )
    stored = store.select("counter_key", F.col("total").alias("_stored"))
    answered = answered.join(stored, "counter_key", "left").select(
        "request_id",
        F.when(
            F.col("_stored").isNotNull() | (F.col("_cnt") > 0),
            F.coalesce(F.col("_stored"), F.lit(0)) + F.col("_sum"),
        )
        .cast("bigint")
        .alias("total"),
    )
    return requests.join(answered, "request_id", "left").select(
        "request_id", "request_ts", "counter_key", "total"
    )


def lookup_miss_report(looked_up: DataFrame, requests: DataFrame) -> DataFrame:
    key = F.col("counter_key")
    reason = (
        F.when(key.isNull() | (key == ""), F.lit("empty"))
        .when(key != F.regexp_replace(key, r"\A\s+|\s+\z", ""), F.lit("padded"))
        .when(F.instr(key, "|") == 0, F.lit("separator"))
        .otherwise(F.lit("unknown"))
    )
    misses = looked_up.where(F.col("total").isNull()).select("request_id")
    return requests.join(misses, "request_id", "inner").select("request_id", "client", reason.alias("reason"))


def stock_elsewhere(requests: DataFrame, store: DataFrame) -> DataFrame:
    """For each request whose key has no stock, the branch of the same company
    that holds most of the SKU: ``request_id, other_branch, other_total``.

    Equal totals go to the first branch in order; both columns are null when
    no other branch has any.  Requests with a positive total, or whose key
    has fewer than two pipes, have no row.
    """
    part = F.split("counter_key", r"\|", 3)
    parts = [part[0].alias("branch"), part[1].alias("company"), part[2].alias("sku")]
    whole = F.size(part) == 3
    # The best two branches of each SKU answer every request: one of them is another branch.
    most = Window.partitionBy("company", "sku").orderBy(F.col("total").desc(), F.col("branch"))
    offers = (
        store.where(whole & (F.col("total") > 0))
        .select(*parts, "total")
        .withColumn("rank", F.row_number().over(most))
        .where("rank <= 2")
        .groupBy("company", "sku")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "branch", "total"))).alias("offers"))
    )
    short = (
        requests.where(whole)
        .join(store.select("counter_key", "total"), "counter_key", "left")
        .where("coalesce(total, 0) <= 0")
        .select("request_id", *parts)
    )
    best = F.get(F.filter("offers", lambda o: o["branch"] != F.col("branch")), F.lit(0))
    return short.join(offers, ["company", "sku"], "left").select(
        "request_id", best["branch"].alias("other_branch"), best["total"].alias("other_total")
    )


# --- sketches ---------------------------------------------------------------


def approx_distinct_skus_per_branch(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    return ledger.groupBy("branch").agg(
        F.approx_count_distinct("sku", rsd).cast("double").alias("approx_skus")
    )


def approx_distinct_transactions_hourly(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    return ledger.groupBy(utc_trunc("hour", "arrival_ts").alias("hour"), "company").agg(
        F.approx_count_distinct("transaction_id", rsd).cast("double").alias("approx_transactions")
    )


def approx_counter_cardinality(ledger: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct keys per day and to date, from mergeable HLL sketches.

    One sketch per day; the to-date figure unions the day sketches in a
    running window over days (a handful of rows), never the raw keys.
    """
    daily = ledger.groupBy(utc_date("arrival_ts").alias("day")).agg(
        F.hll_sketch_agg("counter_key", lg_k).alias("_sk")
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day",
        F.hll_sketch_estimate("_sk").cast("double").alias("approx_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("_sk", True).over(upto)).cast("double").alias("approx_keys_to_date"),
    )


def arrival_lag_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    lag = (epoch_ms(F.col("arrival_ts")) - F.col("source_ts_ms")).alias("lag_ms")
    rows = parsed.where(F.col("source_ts_ms").isNotNull() & F.col("source_table").isNotNull()).select(
        "source_table", lag
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("source_table").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "source_table",
        "messages",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitter_skus(ledger: DataFrame, share: float = 0.00375, tracked: int = 10_000) -> DataFrame:
    """SKUs moved in about ``share`` of all counted movements or more.

    A frequent-items sketch counts them, so memory is bounded by ``tracked``
    however many SKUs there are.  Its counts are off by at most 0.03% of all
    movements with 10,000 tracked items; fewer make it coarser.
    """
    most = min(tracked, math.ceil(2 / share))  # twice as many as can reach the share
    sketch = ledger.agg(
        F.count("sku").alias("_total"), F.expr(f"approx_top_k(sku, {most}, {tracked})").alias("_top")
    )
    return (
        sketch.select("_total", F.inline("_top"))
        .where(F.col("count") >= F.col("_total") * F.lit(share))
        .select(F.col("item").alias("sku"), F.col("count").cast("double").alias("approx_movements"))
    )


# --- message and connector monitoring -------------------------------------------


def hot_branch_share(movements: DataFrame) -> DataFrame:
    """Messages per branch, share of all movements and rank.

    The rank orders the per-branch aggregate (one row per branch, a
    dimension-sized frame) in one window; the total is a scalar subquery.
    """
    per = movements.groupBy("branch").agg(F.count(F.lit(1)).alias("messages"))
    total = movements.agg(F.count(F.lit(1))).scalar()
    ranked = Window.orderBy(F.col("messages").desc(), F.col("branch").asc())
    return per.select(
        "branch",
        "messages",
        (F.col("messages") / total).cast("double").alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def late_message_report(parsed: DataFrame, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    lag = epoch_ms(F.col("arrival_ts")) - F.col("source_ts_ms")
    limit = int(threshold.total_seconds() * 1000)
    return (
        parsed.where(F.col("source_ts_ms").isNotNull())
        .select("seq", "source_table", "branch", lag.alias("lag_ms"))
        .where((F.col("lag_ms") > F.lit(limit)) | (F.col("lag_ms") < 0))
    )


def op_table_mix(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("source_table", "op").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("transaction_id").alias("transactions"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once; payloads are compared by digest,
    so none of them is shuffled."""
    n = F.count(F.lit(1))
    same = (F.count("_h") == 0) | ((F.count("_h") == n) & (F.min("_h") == F.max("_h")))
    return (
        messages.select("msg_id", "arrival_ts", F.sha2("payload", 256).alias("_h"))
        .groupBy("msg_id")
        .agg(
            n.alias("deliveries"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
            same.alias("same_payload"),
        )
        .where(F.col("deliveries") >= 2)
    )


def republished_payloads(messages: DataFrame) -> DataFrame:
    """Equal payload texts published under two or more message ids.

    Rows are grouped by the payload's SHA-256 digest and length rather than
    the text itself, so the shuffle moves 40 bytes per row instead of the
    (possibly multi-kilobyte) payload.
    """
    rows = messages.where(F.col("payload").isNotNull() & (F.col("payload") != ""))
    digest = [F.sha2(F.col("payload"), 256).alias("_h"), F.length("payload").alias("_len")]
    return (
        rows.select("seq", "msg_id", "arrival_ts", *digest)
        .groupBy("_h", "_len")
        .agg(
            F.min("seq").alias("first_seq"),
            F.countDistinct("msg_id").alias("msg_ids"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("msg_ids") >= 2)
        .drop("_h", "_len")
    )


def _decodable(classified: DataFrame) -> DataFrame:
    return classified.where(
        F.col("reason").isNull() | (F.col("reason") != "malformed_json")
    )


def envelope_key_profile(classified_with_payload: DataFrame) -> DataFrame:
    rows = _decodable(classified_with_payload)
    raw = F.from_json(F.col("payload"), RAW_ENVELOPE_SCHEMA, JSON_OPTIONS)
    scoped = rows.select(
        F.json_object_keys("payload").alias("top"),
        raw.alias("_raw"),
    ).select(
        "top",
        F.when(F.ltrim(F.col("_raw.after")).startswith("{"), F.json_object_keys(F.col("_raw.after"))).alias("after"),
        F.when(F.ltrim(F.col("_raw.source")).startswith("{"), F.json_object_keys(F.col("_raw.source"))).alias("source"),
    )
    exploded = scoped.select(
        F.explode(
            F.array(
                F.struct(F.lit("top").alias("scope"), F.array_distinct("top").alias("keys")),
                F.struct(F.lit("after").alias("scope"), F.array_distinct("after").alias("keys")),
                F.struct(F.lit("source").alias("scope"), F.array_distinct("source").alias("keys")),
            )
        ).alias("s")
    ).select(F.col("s.scope").alias("scope"), F.explode_outer("s.keys").alias("key_name"))
    return (
        exploded.where(F.col("key_name").isNotNull())
        .groupBy("scope", "key_name")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def schema_drift_keys(classified_with_payload: DataFrame) -> DataFrame:
    known = F.array(*[F.lit(k) for k in ENVELOPE_KEYS])
    rows = _decodable(classified_with_payload).select(
        "arrival_ts", F.array_distinct(F.json_object_keys("payload")).alias("_keys")
    )
    extra = rows.select("arrival_ts", F.explode(F.array_except("_keys", known)).alias("key_name"))
    return extra.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def reject_reason_counts(rejects: DataFrame, messages: DataFrame) -> DataFrame:
    rows = rejects.select("seq", "reason", F.sha2("payload", 256).alias("_h")).join(
        messages.select("seq", "arrival_ts"), "seq", "inner"
    )
    return rows.groupBy(utc_trunc("hour", "arrival_ts").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.countDistinct("_h").alias("distinct_payloads"),
    )


def stream_throughput(messages: DataFrame, ledger: DataFrame, rejects: DataFrame) -> DataFrame:
    minute = utc_trunc("minute", "arrival_ts").alias("minute")
    got = messages.groupBy(minute).agg(F.count(F.lit(1)).alias("messages"))
    counted = ledger.groupBy(minute).agg(F.count(F.lit(1)).alias("counted"))
    arrivals = messages.select("seq", "arrival_ts")
    rejected = (
        rejects.select("seq").join(arrivals, "seq", "inner").groupBy(minute).agg(F.count(F.lit(1)).alias("rejected"))
    )
    out = got.join(counted, "minute", "left").join(rejected, "minute", "left")
    c = F.coalesce(F.col("counted"), F.lit(0))
    r = F.coalesce(F.col("rejected"), F.lit(0))
    return out.select(
        "minute",
        "messages",
        c.cast("bigint").alias("counted"),
        r.cast("bigint").alias("rejected"),
        (F.col("messages") - c - r).cast("bigint").alias("other"),
    )


# --- dedup and routing reports ---------------------------------------------------


def dedup_suppressed(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("kept_seq") != F.col("seq")).select(
        "seq", "transaction_id", "kept_seq", "lag_ms"
    )


def transaction_line_loss(outcomes: DataFrame) -> DataFrame:
    kept = F.col("kept_seq") == F.col("seq")
    value = bigint_text(F.col("value"))
    out = outcomes.groupBy("transaction_id").agg(
        F.countDistinct("sku").alias("skus"),
        F.countDistinct(F.when(kept, F.col("sku"))).alias("counted_skus"),
        F.count(F.when(~kept, F.lit(1))).alias("dropped_rows"),
        F.coalesce(F.sum(F.when(~kept, value)), F.lit(0)).cast("bigint").alias("dropped_value"),
    )
    return out.where(F.col("skus") >= 2)


def route_other_movements(route1: DataFrame) -> DataFrame:
    return route1.groupBy("company").agg(
        F.count(F.lit(1)).alias("movements"),
        F.countDistinct("branch").alias("branches"),
        F.coalesce(F.sum(bigint_text(F.col("value"))), F.lit(0)).cast("bigint").alias("net_value"),
    )


def branch_idle_gaps(ledger: DataFrame, gap: timedelta = timedelta(hours=2)) -> DataFrame:
    gap_us = int(gap.total_seconds() * 1_000_000)
    return sequences.sessions(ledger, "branch", gap_us)


# --- dimension history ------------------------------------------------------------


def _indexed_reads(snapshots: DataFrame) -> DataFrame:
    reads = snapshots.select("snapshot_ts").distinct()
    return reads.select("snapshot_ts", F.row_number().over(Window.orderBy("snapshot_ts")).alias("_i"))


def dimension_changes(snapshots: DataFrame) -> DataFrame:
    reads = F.broadcast(_indexed_reads(snapshots))
    clean = clean_snapshots_lenient(snapshots).join(reads, "snapshot_ts", "inner")
    cur = clean.select("_i", "branch_id", F.col("cpy_id").alias("new_cpy_id"))
    prev = clean.select((F.col("_i") + 1).alias("_i"), "branch_id", F.col("cpy_id").alias("old_cpy_id"))
    both = cur.join(prev, ["_i", "branch_id"], "full").where(F.col("_i") >= 2)
    change = (
        F.when(F.col("old_cpy_id").isNull(), F.lit("added"))
        .when(F.col("new_cpy_id").isNull(), F.lit("removed"))
        .when(F.col("old_cpy_id") != F.col("new_cpy_id"), F.lit("moved"))
    )
    return (
        both.select("_i", "branch_id", change.alias("change"), "old_cpy_id", "new_cpy_id")
        .where(F.col("change").isNotNull())
        .join(reads, "_i", "inner")
        .select("snapshot_ts", "branch_id", "change", "old_cpy_id", "new_cpy_id")
    )


def branch_company_history(snapshots: DataFrame) -> DataFrame:
    reads = F.broadcast(_indexed_reads(snapshots))
    clean = clean_snapshots_lenient(snapshots).join(reads, "snapshot_ts", "inner")
    w = Window.partitionBy("branch_id").orderBy("_i")
    prev_i = F.lag("_i").over(w)
    prev_c = F.lag("cpy_id").over(w)
    marked = clean.withColumn(
        "_new", F.when(prev_i.isNull() | (prev_i != F.col("_i") - 1) | (prev_c != F.col("cpy_id")), 1).otherwise(0)
    )
    marked = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy("branch_id", "_run").agg(
        F.first("cpy_id").alias("cpy_id"),
        F.min("snapshot_ts").alias("valid_from"),
        (F.max("_i") + 1).alias("_next"),
    )
    ends = reads.select(F.col("_i").alias("_next"), F.col("snapshot_ts").alias("valid_to"))
    return runs.join(ends, "_next", "left").select("branch_id", "cpy_id", "valid_from", "valid_to")


def dimension_coverage(assigned: DataFrame, clean: DataFrame) -> DataFrame:
    dim = clean.select("snapshot_ts", F.col("branch_id").alias("branch"), F.lit(True).alias("_hit"))
    rows = assigned.join(dim, ["snapshot_ts", "branch"], "left")
    hit = F.col("_hit").isNotNull()
    return rows.groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("movements"),
        F.count(F.when(hit, F.lit(1))).alias("matched"),
        F.count(F.when(~hit, F.lit(1))).alias("unknown_branch"),
        F.countDistinct(F.when(~hit, F.col("branch"))).alias("unknown_branches"),
    )


def unknown_branch_recovery(unknown: DataFrame, clean: DataFrame) -> DataFrame:
    """The first later read that holds each unknown row's branch.

    It depends only on the branch and the read in force, so it is found once
    for each such pair, in one pass over the branch's reads from last to first.
    """
    pairs = unknown.where(F.col("snapshot_ts").isNotNull()).select("branch", "snapshot_ts").distinct()
    reads = clean.select(
        F.col("branch_id").alias("branch"), "snapshot_ts", F.struct("snapshot_ts", "cpy_id").alias("_read")
    )
    later = Window.partitionBy("branch").orderBy(F.col("snapshot_ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    matches = (
        reads.unionByName(pairs, allowMissingColumns=True)
        .withColumn("_match", F.last("_read", ignorenulls=True).over(later))
        .where(F.col("_read").isNull() & F.col("_match").isNotNull())
    )
    return unknown.join(matches, ["branch", "snapshot_ts"], "inner").select(
        "seq", "branch", F.col("_match.snapshot_ts").alias("first_match_ts"), F.col("_match.cpy_id").alias("cpy_id")
    )
