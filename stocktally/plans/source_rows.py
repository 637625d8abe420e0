"""The source's present rows, rebuilt from its change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.functions.envelope import JSON_OPTIONS, ROW_FIELDS, number_text, row_schema
from stocktally.functions.totals import as_bigint, wide
from stocktally.operators.cdc import classify_messages, table_filter
from stocktally.plans.backfill import CounterRun
from stocktally.settings import DEFAULT, CounterSettings

IDENTITY = ("branch", "sku", "transaction_id", "line_no")
_FIELDS = (*ROW_FIELDS, ("line_no", "line_no"))


def detail_rows(messages: DataFrame, table: str = "TRANSACTION_DETAIL", with_arrival: bool = False) -> DataFrame:
    """Rows of ``table`` as the latest change of each left them.

    Creates, reads and updates set the row in ``after``; deletes remove the
    row in ``before``, as do updates that moved a row to another identity.
    The latest change by source time, capture time, arrival and ``seq`` decides,
    with missing times lowest.  A payload delivered again is ignored.  Rows
    with a null in their identity have no effect, and an update without a
    whole new row removes nothing.

    Returns the identity columns, ``value`` and the deciding ``seq``, on request
    with that message's ``arrival_ts``.
    """
    parsed = classify_messages(messages, strict=False, keep_before=True, fields=_FIELDS)
    parsed = table_filter(parsed.where("reason is null or reason = 'missing_field'"), table)
    names = [name for _, name in _FIELDS]
    row = F.struct("arrival_ts", "seq", "source_ts_ms", "ts_ms", "op", "before_text", *names)
    first = (
        parsed.groupBy(F.sha2("payload", 256), F.length("payload")).agg(F.min(row).alias("m")).select("m.*")
    )
    before = F.from_json(
        F.when(F.ltrim("before_text").startswith("{"), F.col("before_text")), row_schema(_FIELDS), JSON_OPTIONS
    )
    changes = first.select("*", before.alias("old")).select(
        "op", "source_ts_ms", "ts_ms", "arrival_ts", "seq",
        F.struct(*names).alias("new"),
        F.struct(*[number_text(F.col(f"old.{source}"), F.col("before_text")).alias(name) for source, name in _FIELDS])
        .alias("old"),
    )

    def whole(side: str):
        return F.expr(" and ".join(f"{side}.{name} is not null" for name in IDENTITY))

    moved = F.expr(" or ".join(f"new.{name} <> old.{name}" for name in IDENTITY))
    sets = F.col("op").isin("c", "r", "u") & whole("new")
    removes = whole("old") & ((F.col("op") == "d") | ((F.col("op") == "u") & whole("new") & moved))
    effects = F.array(
        F.when(sets, F.struct(F.col("new").alias("row"), F.lit(False).alias("gone"))),
        F.when(removes, F.struct(F.col("old").alias("row"), F.lit(True).alias("gone"))),
    )
    effects = changes.withColumn("effect", F.explode(F.array_compact(effects)))
    order = ("source_ts_ms", "ts_ms", "arrival_ts", "seq")
    latest = F.max(F.struct(*order, F.col("effect.gone").alias("gone"), F.col("effect.row.value").alias("value")))
    return (
        effects.groupBy(*[F.col(f"effect.row.{name}").alias(name) for name in IDENTITY])
        .agg(latest.alias("last"))
        .where("not last.gone")
        .select(*IDENTITY, "last.value", "last.seq", *["last.arrival_ts"] * with_arrival)
    )


def counters_against_rows(
    counted: DataFrame, messages: DataFrame, snapshots: DataFrame, settings: CounterSettings = DEFAULT
) -> DataFrame:
    """Each counter beside the sum of the source's present rows: ``counter_key, counted, in_rows, difference``.

    A row belongs to the company that its branch had when its deciding message
    arrived, and counts under the same rules as a movement.  A key that one side
    lacks is 0 there; keys that agree stay.
    """
    rows = detail_rows(messages, settings.source_table, with_arrival=True)
    in_rows = CounterRun.after_dedup(rows, snapshots, settings).counters
    sides = counted.select("counter_key", F.col("total").alias("counted")).join(
        in_rows.select("counter_key", F.col("total").alias("in_rows")), "counter_key", "full"
    )
    return sides.na.fill(0, ["counted", "in_rows"]).withColumn(
        "difference", as_bigint(wide(F.col("counted")) - wide(F.col("in_rows")))
    )
