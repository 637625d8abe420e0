"""The counter job as a batch plan over a whole message table.

``CounterRun`` chains the operators in the order of the live job:

    parse (strict) -> rejects | movements -> table filter -> transaction dedup
    -> snapshot in force -> branch join -> company route -> route 0
    -> counter key (bad values set aside) -> signed sum per key

Each stage is a lazily built DataFrame, so a report that needs only the
ledger never builds the reject branch, and Catalyst prunes every column a
stage does not use.  Every message gets exactly one outcome: counted,
filtered, duplicate, route 1, or a reject reason.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.operators import cdc, counters, dedup, dimension, routing
from stocktally.settings import DEFAULT, CounterSettings, stage

LEDGER_COLUMNS = [
    "seq",
    "arrival_ts",
    "branch",
    "company",
    "sku",
    "transaction_id",
    "value",
    "counter_key",
]


class CounterRun:
    """Stages of the counter job over ``messages`` and branch ``snapshots``."""

    def __init__(
        self,
        messages: DataFrame,
        snapshots: DataFrame,
        settings: CounterSettings = DEFAULT,
        max_key_rows: int | None = None,
    ):
        self.messages = messages
        self.snapshots = snapshots
        self.settings = settings
        self.max_key_rows = max_key_rows
        self._matched_staged = False

    @classmethod
    def after_dedup(
        cls,
        kept: DataFrame,
        snapshots: DataFrame,
        settings: CounterSettings = DEFAULT,
        parse_rejects: DataFrame | None = None,
        payloads: DataFrame | None = None,
    ) -> "CounterRun":
        """Stages from the dimension join on, for rows already deduplicated
        (a micro-batch of the streaming job).  ``payloads`` (``seq,
        payload``) supplies raw payloads for the rejects found after dedup."""
        run = cls(payloads, snapshots, settings)
        run.__dict__["kept"] = kept
        if parse_rejects is not None:
            run.__dict__["parse_rejects"] = parse_rejects
        return run

    @cached_property
    def classified(self) -> DataFrame:
        """Parse outcome of every message, staged once.

        The payload is kept only for rejects.  The frame is staged as Parquet
        in the shared checkpoint folder: every later stage reads the staged
        columns it needs instead of decoding JSON again, and a lost executor
        re-reads the staged files, not the raw table.
        """
        c = cdc.classify_messages(self.messages, strict=self.settings.strict, fields=self.settings.fields)
        c = c.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
        return stage(c, "classified")

    @cached_property
    def parse_rejects(self) -> DataFrame:
        return self.classified.where(F.col("reason").isNotNull()).select(*cdc.REJECT_COLUMNS)

    @cached_property
    def movements(self) -> DataFrame:
        return cdc.movements_of(self.classified)

    @cached_property
    def filtered(self) -> DataFrame:
        return cdc.table_filter(self.movements, self.settings.source_table)

    @cached_property
    def kept(self) -> DataFrame:
        s = self.settings
        bound = self.max_key_rows
        if bound is None:
            # Row count of the staged Parquet (footer metadata only): no key
            # can hold more rows than the table, so when the table is below
            # the heavy-key threshold the probe for heavy keys is skipped.
            bound = self.classified.count()
        return dedup.txn_dedup(self.filtered, s.dedup_keys, s.horizon, s.heavy_key_rows, bound)

    @cached_property
    def assigned(self) -> DataFrame:
        return dimension.assign_snapshot(self.kept, self.snapshots)

    @cached_property
    def clean_dimension(self) -> DataFrame:
        return dimension.clean_snapshots(self.snapshots)

    @cached_property
    def matched(self) -> DataFrame:
        """Deduplicated movements left-joined with their snapshot; a null
        ``company`` marks an unknown branch."""
        return dimension.enrich(self.assigned, self.clean_dimension, "left")

    def stage_matched(self) -> None:
        """Stage the matched movements, so that the ledger and the rejects
        derived from them share one dedup pass."""
        self.__dict__["matched"] = stage(self.matched, "matched")
        self._matched_staged = True
        for name in ("enriched", "unknown_branch", "routed", "route0", "keyed", "bad_values", "ledger", "counters", "rejects"):
            self.__dict__.pop(name, None)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.matched.where(F.col("company").isNotNull()).select(
            "seq", "arrival_ts", "branch", "company", "sku", "transaction_id", "value", "snapshot_ts"
        )

    @cached_property
    def unknown_branch(self) -> DataFrame:
        return self.matched.where(F.col("company").isNull()).select(
            "seq", "arrival_ts", "branch", "snapshot_ts"
        )

    @cached_property
    def routed(self) -> DataFrame:
        return routing.company_route(self.enriched, self.settings.route0_companies)

    @cached_property
    def route0(self) -> DataFrame:
        return routing.route_select(self.routed, 0)

    @cached_property
    def keyed(self) -> DataFrame:
        return counters.with_delta(self.route0, self.settings.separator)

    @cached_property
    def bad_values(self) -> DataFrame:
        return self.keyed.where(F.col("delta").isNull()).select("seq", "counter_key", "value")

    @cached_property
    def ledger(self) -> DataFrame:
        """Every counted movement: value as bigint and its counter key."""
        return self.keyed.where(F.col("delta").isNotNull()).select(
            "seq",
            "arrival_ts",
            "branch",
            "company",
            "sku",
            "transaction_id",
            F.col("delta").alias("value"),
            "counter_key",
        )

    @cached_property
    def counters(self) -> DataFrame:
        return counters.stock_counter(self.ledger, "value")

    @cached_property
    def rejects(self) -> DataFrame:
        """Every rejected message with its first reason and raw payload."""
        late = (
            self.unknown_branch.select("seq", F.lit("unknown_branch").alias("reason"))
            .unionByName(self.bad_values.select("seq", F.lit("bad_value").alias("reason")))
        )
        if self._matched_staged and late.count() <= self.settings.broadcast_max_rows:
            # Size checked: pick the payloads out of the message scan with a
            # broadcast hash join instead of shuffling every payload by seq.
            late = F.broadcast(late)
        late = self.messages.select("seq", "payload").join(late, "seq", "inner")
        return self.parse_rejects.unionByName(late.select(*cdc.REJECT_COLUMNS))

    @cached_property
    def duplicates(self) -> DataFrame:
        """Filtered movements with the kept row that decides each one."""
        s = self.settings
        return dedup.dedup_outcomes(
            self.filtered, s.dedup_keys, s.horizon, s.heavy_key_rows, kept=self.kept
        )
