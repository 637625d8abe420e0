"""Runnable jobs: each takes a SparkSession and a folder of input tables.

The folder holds ``cdc_messages``, ``branch_snapshots``, ``counter_snapshot``
and ``lookup_requests`` as ``<name>.parquet``.  Each job reads what it needs
with declared schemas, runs the operators, and returns the result as a
DataFrame.  Jobs whose purpose is to produce a durable table (rejects,
ledger, merged store, snapshot table, archive) write it under the session's
checkpoint folder and return the written table read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.operators import cdc, counters, dedup, dimension, routing
from stocktally.plans import reports
from stocktally.plans.backfill import CounterRun
from stocktally.plans.forecast import daily_movement_forecast as forecast_daily
from stocktally.plans.outliers import movement_outliers
from stocktally.plans.replay import apply_replay, replay_rejects
from stocktally.plans.source_rows import counters_against_rows, detail_rows
from stocktally.plans.state_size import ids_held_by_hour
from stocktally.plans.store import (
    load_snapshots,
    merge_into_store,
    write_ledger,
    write_rejects,
)
from stocktally.settings import DEFAULT, CounterSettings, scratch_path, stage
from stocktally.sources import (
    read_branch_snapshots,
    read_counter_snapshot,
    read_lookup_requests,
    read_messages,
    table_path,
)
from stocktally.streaming.sink import CounterStore

SPAN_START = datetime(2026, 11, 2, tzinfo=timezone.utc)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, table_path(folder, "cdc_messages"))


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_branch_snapshots(spark, table_path(folder, "branch_snapshots"))


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return read_counter_snapshot(spark, table_path(folder, "counter_snapshot"))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_lookup_requests(spark, table_path(folder, "lookup_requests"))


def counter_run(spark: SparkSession, folder: str, settings: CounterSettings = DEFAULT) -> CounterRun:
    """The counter job's stages over the tables in ``folder``."""
    return CounterRun(_messages(spark, folder), _snapshots(spark, folder), settings)


# --- sources, parsing, filtering ------------------------------------------------


def message_source(spark: SparkSession, folder: str) -> DataFrame:
    """Raw change messages with their declared columns, nothing dropped or altered."""
    return _messages(spark, folder).select("seq", "msg_id", "publish_ts", "arrival_ts", "payload")


def cdc_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope columns and movement field texts of every message that decodes, strict mode."""
    return cdc.cdc_parse(_messages(spark, folder), strict=True)


def cdc_parse_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """As cdc_parse, ignoring unknown top-level keys instead of rejecting the message."""
    return cdc.cdc_parse(_messages(spark, folder), strict=False)


def cdc_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become movements, with the first reason; written as a table."""
    rejects = cdc.cdc_rejects(_messages(spark, folder), strict=True)
    return write_rejects(rejects, scratch_path(spark, "cdc-rejects"))


def movement_project(spark: SparkSession, folder: str) -> DataFrame:
    """One text movement row per well-formed change message."""
    return cdc.movement_project(_messages(spark, folder))


def table_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Movements of the transaction detail table only, compared exactly."""
    return cdc.table_filter(cdc.movement_project(_messages(spark, folder)), DEFAULT.source_table)


def envelope_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages carry each key at the top level and inside after and source."""
    classified = cdc.classify_messages(_messages(spark, folder), strict=False)
    return reports.envelope_key_profile(classified)


def schema_drift_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Unexpected top-level keys that strict parsing rejects, with counts and first/last arrival."""
    classified = cdc.classify_messages(_messages(spark, folder), strict=False)
    return reports.schema_drift_keys(classified)


def op_table_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed messages per source table and operation."""
    return reports.op_table_mix(cdc.cdc_parse(_messages(spark, folder)))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrived over an hour after, or before, their source commit time."""
    return reports.late_message_report(cdc.cdc_parse(_messages(spark, folder)))


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lag percentiles from source commit to arrival, per source table."""
    return reports.arrival_lag_quantiles(cdc.cdc_parse(_messages(spark, folder)))


def delete_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delete events (rejected, never reversed) with the row values they carried before."""
    c = cdc.classify_messages(_messages(spark, folder), strict=True, keep_before=True)
    parsed = c.where(F.col("reason").isNull() | (F.col("reason") == "missing_field"))
    return parsed.where(F.col("op") == "d").select(
        "seq", "arrival_ts", "source_table", *cdc.before_fields("before_text")
    )


def detail_table_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Present rows of the source's transaction detail table, rebuilt from its changes and written."""
    path = scratch_path(spark, "detail-rows")
    detail_rows(_messages(spark, folder), DEFAULT.source_table).write.parquet(path)
    return spark.read.parquet(path)


def counter_vs_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each counter beside the sum of the source's present rows, to show how far the job's rules mislead it."""
    counted = counter_run(spark, folder).counters
    return counters_against_rows(counted, _messages(spark, folder), _snapshots(spark, folder))


def hot_branch_share(spark: SparkSession, folder: str) -> DataFrame:
    """Message volume per branch, its share and rank, to size partitions for hot keys."""
    return reports.hot_branch_share(cdc.movement_project(_messages(spark, folder)))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Broker message ids delivered more than once, with spread and payload equality."""
    return reports.redelivery_report(_messages(spark, folder))


def republished_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Change events published more than once under different message ids."""
    return reports.republished_payloads(_messages(spark, folder))


# --- dedup ------------------------------------------------------------------------


def txn_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Movements kept by the 10-hour transaction-id dedup measured from the kept row."""
    return counter_run(spark, folder).kept


def txn_dedup_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """The dedup keyed by transaction id and SKU, so every line counts once per horizon."""
    run = counter_run(spark, folder)
    return dedup.txn_dedup(
        run.filtered, ("transaction_id", "sku"), DEFAULT.horizon, DEFAULT.heavy_key_rows, run.classified.count()
    )


def dedup_suppressed(spark: SparkSession, folder: str) -> DataFrame:
    """Each movement dropped as a duplicate, with the kept row that suppressed it."""
    return reports.dedup_suppressed(counter_run(spark, folder).duplicates)


def dedup_state_size(spark: SparkSession, folder: str) -> DataFrame:
    """Most transaction ids that the dedup holds at once in each hour, to size the state store."""
    run = counter_run(spark, folder)
    return ids_held_by_hour(run.kept, run.filtered, run.settings.horizon)


def transaction_line_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of multi-SKU transactions that the transaction-id dedup discards."""
    return reports.transaction_line_loss(counter_run(spark, folder).duplicates)


# --- dimension --------------------------------------------------------------------


def dimension_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Branch and company texts of every row of one read of the branch view, uncleaned."""
    return dimension.dimension_scan(_snapshots(spark, folder))


def dimension_map(spark: SparkSession, folder: str) -> DataFrame:
    """One read of the branch view as a validated branch-to-company lookup."""
    return dimension.dimension_map(_snapshots(spark, folder))


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Branches mapped to several companies within one read."""
    return dimension.dimension_conflicts(_snapshots(spark, folder))


def dimension_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every read of the branch view cleaned, validated and written as a snapshot table."""
    return load_snapshots(_snapshots(spark, folder), scratch_path(spark, "branch-snapshots")).table


def dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Branches added, removed or moved between consecutive reads."""
    return reports.dimension_changes(_snapshots(spark, folder))


def branch_company_history(spark: SparkSession, folder: str) -> DataFrame:
    """Slowly changing history of each branch's company across reads."""
    return reports.branch_company_history(_snapshots(spark, folder))


def dimension_epoch_assign(spark: SparkSession, folder: str) -> DataFrame:
    """The branch view read each deduplicated movement is joined with."""
    return counter_run(spark, folder).assigned.select("seq", "arrival_ts", "snapshot_ts")


def dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated movements enriched from the read in force at their arrival."""
    return counter_run(spark, folder).enriched


def branch_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated movements joined with one read (the one taken at job start)."""
    run = counter_run(spark, folder)
    return dimension.branch_enrich(run.kept, run.snapshots)


def dimension_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per read, movements that found their branch and those that did not."""
    run = counter_run(spark, folder)
    return reports.dimension_coverage(run.assigned, run.clean_dimension)


def unknown_branch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated movements dropped because their branch is missing from the read in force."""
    return counter_run(spark, folder).unknown_branch


def unknown_branch_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown-branch movements that a later read would have matched, and with which company."""
    run = counter_run(spark, folder)
    return reports.unknown_branch_recovery(run.unknown_branch, run.clean_dimension)


# --- routing and counters -------------------------------------------------------------


def company_route(spark: SparkSession, folder: str) -> DataFrame:
    """Route of each enriched movement: companies 1, 2, 3 to route 0, others to route 1."""
    return counter_run(spark, folder).routed.select("seq", "company", "route")


def route_select(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched movements of route 0, the ones the counters consume."""
    return counter_run(spark, folder).route0.drop("snapshot_ts")


def route_other_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Route 1 movements (computed, never counted) summarised per company."""
    return reports.route_other_movements(routing.route_select(counter_run(spark, folder).routed, 1))


def counter_key(spark: SparkSession, folder: str) -> DataFrame:
    """Counter key and 64-bit delta of each route 0 movement with an integer value."""
    return counters.counter_key(counter_run(spark, folder).route0, DEFAULT.separator)


def bad_value_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Route 0 movements whose value is not a 64-bit integer."""
    return counter_run(spark, folder).bad_values


def stock_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Signed sum of deltas per counter key."""
    keyed = counters.counter_key(counter_run(spark, folder).route0, DEFAULT.separator)
    return counters.stock_counter(keyed)


def stock_counter_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The whole counter job over the message table: counters, with the
    rejects and the ledger written beside them."""
    from stocktally.plans.store import run_backfill

    return run_backfill(counter_run(spark, folder), scratch_path(spark, "backfill")).counters


def movement_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Audit ledger of every counted movement, written partitioned by arrival date."""
    return write_ledger(counter_run(spark, folder).ledger, scratch_path(spark, "ledger"))


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected message with raw payload and first reason, written as a table."""
    run = counter_run(spark, folder)
    run.stage_matched()
    return write_rejects(run.rejects, scratch_path(spark, "rejects"))


def reject_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Judge quarantined messages again with the mended parser and branch view, and count what is recovered."""
    run = counter_run(spark, folder)
    replayed = stage(replay_rejects(run), "replayed")
    store = CounterStore(spark, scratch_path(spark, "replayed-store"))
    store.initialise(run.counters)
    apply_replay(store, replayed)
    return replayed.select("seq", "outcome", "counter_key", "delta")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects per reason and arrival hour."""
    run = counter_run(spark, folder)
    run.stage_matched()
    return reports.reject_reason_counts(run.rejects, run.messages)


def stream_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute messages received, counted, rejected and otherwise dropped."""
    run = counter_run(spark, folder)
    run.stage_matched()
    return reports.stream_throughput(run.messages, run.ledger, run.rejects)


def update_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Counted updates with the before value whose difference the counters ignore."""
    run = counter_run(spark, folder)
    c = cdc.classify_messages(run.messages, strict=True, keep_before=True)
    updates = c.where(F.col("reason").isNull() & (F.col("op") == "u")).select(
        "seq", cdc.before_fields("before_text")[3].alias("_before")
    )
    from stocktally.functions.envelope import bigint_text

    rows = run.ledger.join(updates, "seq", "inner")
    before = bigint_text(F.col("_before"))
    return rows.select(
        "seq",
        "counter_key",
        F.col("value").alias("after_value"),
        before.alias("before_value"),
        (F.col("value") - before).alias("difference"),
    )


# --- ledger reports -------------------------------------------------------------------


def counter_totals_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Net movement and activity per branch and company."""
    return reports.totals_by_branch(counter_run(spark, folder).ledger)


def counter_totals_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Net movement per company with receipts and issues apart."""
    return reports.totals_by_company(counter_run(spark, folder).ledger)


def counter_totals_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Net movement per SKU across the chain."""
    return reports.totals_by_sku(counter_run(spark, folder).ledger)


def daily_net_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net movement per counter key."""
    return reports.daily_net_movement(counter_run(spark, folder).ledger)


def hourly_net_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Net movement per company in one-hour tumbling windows of arrival."""
    return reports.hourly_net_movement(counter_run(spark, folder).ledger)


def sliding_movement_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Movements and net per branch in one-hour windows sliding every 15 minutes."""
    return reports.sliding_movement_rate(counter_run(spark, folder).ledger)


def sku_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Units issued per active day per SKU."""
    return reports.sku_velocity(counter_run(spark, folder).ledger)


def branch_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per branch split by two-hour silences."""
    return reports.branch_idle_gaps(counter_run(spark, folder).ledger)


def counter_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Counter keys made ambiguous by a separator inside a key part."""
    return reports.counter_key_collisions(counter_run(spark, folder).ledger, DEFAULT.separator)


def split_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Branch/SKU stock split over several company keys after a branch moved company."""
    return reports.split_counters(counter_run(spark, folder).ledger)


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 counters with the largest absolute net movement."""
    return reports.top_movers(counter_run(spark, folder).counters, 100)


def approx_distinct_skus_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct SKUs moved per branch."""
    return reports.approx_distinct_skus_per_branch(counter_run(spark, folder).ledger)


def approx_distinct_transactions_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct transactions per hour and company."""
    return reports.approx_distinct_transactions_hourly(counter_run(spark, folder).ledger)


def approx_counter_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct counter keys per day and to date."""
    return reports.approx_counter_cardinality(counter_run(spark, folder).ledger)


def heavy_hitter_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs moved in at least 0.375% of all counted movements."""
    return reports.heavy_hitter_skus(counter_run(spark, folder).ledger)


def movement_outlier_model(spark: SparkSession, folder: str) -> DataFrame:
    """Movements far outside their branch and SKU's usual sizes."""
    return movement_outliers(stage(counter_run(spark, folder).ledger, "ledger"))


def daily_movement_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of each counter's daily net movement for the last two days."""
    daily = stage(reports.daily_net_movement(counter_run(spark, folder).ledger), "daily-net")
    start = SPAN_START.date()
    return forecast_daily(daily, start, train_days=12, horizon_days=2)


# --- store --------------------------------------------------------------------------------


def counter_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The counter store after adding the span's movements, written as a table."""
    run = counter_run(spark, folder)
    return merge_into_store(
        _store(spark, folder), reports.key_deltas(run.ledger), scratch_path(spark, "store"), "backfill"
    )


def counter_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each store application's request answered from the merged store."""
    store = counter_store_merge(spark, folder)
    return counters.lookup(_requests(spark, folder), store).select("request_id", "counter_key", "total")


def lookup_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that found no counter, classified by likely cause."""
    requests = _requests(spark, folder)
    looked = counter_lookup(spark, folder)
    return reports.lookup_miss_report(looked, requests)


def stock_elsewhere(spark: SparkSession, folder: str) -> DataFrame:
    """For requests that find no stock, the branch of the same company that holds most of the SKU."""
    return reports.stock_elsewhere(_requests(spark, folder), counter_store_merge(spark, folder))


def counter_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Counter store totals as they stood at 2026-11-09 00:00 UTC."""
    as_of = datetime(2026, 11, 9, tzinfo=timezone.utc)
    return reports.counter_as_of(_store(spark, folder), counter_run(spark, folder).ledger, as_of)


def counter_lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each request answered with the total the store held at request time."""
    return reports.lookup_as_of(_requests(spark, folder), counter_run(spark, folder).ledger, _store(spark, folder))


def counter_store_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counters the span changed, with totals before and after."""
    return reports.counter_store_diff(_store(spark, folder), counter_run(spark, folder).counters)


def negative_stock_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Counters below zero after the span, split into branch, company and SKU."""
    return reports.negative_stock_keys(counter_store_merge(spark, folder), DEFAULT.separator)


def running_counter_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change to each counter with the running total after it."""
    return reports.running_counter_history(counter_run(spark, folder).ledger, _store(spark, folder))


def first_negative_time(spark: SparkSession, folder: str) -> DataFrame:
    """When each counter first went below zero and how low it went."""
    return reports.first_negative_time(running_counter_history(spark, folder))
