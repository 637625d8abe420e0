"""Parse change messages, set rejects aside, project movements, filter tables.

``classify_messages`` decodes every message once and attaches the first
reject reason that applies (``malformed_json``, ``unknown_field``,
``missing_field``) or null.  The other operators are views of that one
decoded frame, so a job that needs both movements and rejects parses each
payload once.  Everything runs as built-in column expressions inside the
JVM; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.functions.envelope import (
    CORRUPT_FIELD,
    ROW_FIELDS,
    ROW_SCHEMA,
    JSON_OPTIONS,
    epoch_ms_text,
    number_text,
    parse_envelope,
)
from stocktally.settings import ENVELOPE_KEYS

PARSED_COLUMNS = [
    "seq",
    "arrival_ts",
    "op",
    "ts_ms",
    "source_ts_ms",
    "source_table",
    "branch",
    "sku",
    "transaction_id",
    "value",
]

MOVEMENT_COLUMNS = [
    "seq",
    "arrival_ts",
    "branch",
    "sku",
    "transaction_id",
    "source_table",
    "value",
]

REJECT_COLUMNS = ["seq", "payload", "reason"]

_KNOWN_KEYS = ", ".join(f"'{k}'" for k in ENVELOPE_KEYS)


def classify_messages(
    messages: DataFrame, strict: bool = True, keep_before: bool = False, fields=ROW_FIELDS
) -> DataFrame:
    """Decode each message and attach its parse outcome.

    Output columns: ``seq, arrival_ts, payload, reason`` plus the envelope
    columns of ``PARSED_COLUMNS`` (and ``before_text`` when asked).
    ``reason`` is null for a message that becomes a movement.  ``fields``
    maps keys of ``after`` to the movement columns ``branch``, ``sku``,
    ``transaction_id`` and ``value``.

    * ``malformed_json``: null, empty, not one JSON object, single quotes,
      NaN, truncated, or ``after``/``source`` not an object.
    * ``unknown_field`` (strict only): a top-level key outside the envelope.
    * ``missing_field``: ``after`` or ``source`` null/absent, or a movement
      field or ``source.table`` null/absent (names are case-sensitive).
    """
    env = parse_envelope(F.col("payload"), fields)
    # The one-element ``inline`` is a plan barrier: filters on parsed fields
    # stay above it, so each payload is decoded once instead of once per
    # pushed-down predicate.
    decoded = messages.select(
        "seq",
        "arrival_ts",
        "payload",
        F.inline(F.array(F.struct(env.alias("env")))),
    )
    malformed = (
        F.col("payload").isNull()
        | F.col("env").isNull()
        | F.col(f"env.{CORRUPT_FIELD}").isNotNull()
    )
    if strict:
        unknown = F.expr(
            f"exists(json_object_keys(payload), k -> NOT array_contains(array({_KNOWN_KEYS}), k))"
        )
    else:
        unknown = F.lit(False)
    payload = F.col("payload")
    row_cols = [number_text(F.col(f"env.after.`{src}`"), payload).alias(dst) for src, dst in fields]
    missing = (
        F.col("env.after").isNull()
        | F.col("env.source").isNull()
        | F.col("env.source.table").isNull()
    )
    for src, _ in fields:
        missing = missing | F.col(f"env.after.`{src}`").isNull()
    reason = (
        F.when(malformed, F.lit("malformed_json"))
        .when(unknown, F.lit("unknown_field"))
        .when(missing, F.lit("missing_field"))
    )
    cols = [
        "seq",
        "arrival_ts",
        "payload",
        reason.alias("reason"),
        F.col("env.op").alias("op"),
        epoch_ms_text(F.col("env.ts_ms"), payload).alias("ts_ms"),
        epoch_ms_text(F.col("env.source.ts_ms"), payload).alias("source_ts_ms"),
        F.col("env.source.table").alias("source_table"),
        *row_cols,
    ]
    if keep_before:
        cols.append(F.col("env.before").alias("before_text"))
    return decoded.select(*cols)


def cdc_parse(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Every message that decodes (strict: and has only envelope keys)."""
    c = classify_messages(messages, strict=strict)
    ok = F.col("reason").isNull() | (F.col("reason") == "missing_field")
    return c.where(ok).select(*PARSED_COLUMNS)


def cdc_rejects(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Messages that cannot become movements, with the first reason."""
    return classify_messages(messages, strict=strict).where(F.col("reason").isNotNull()).select(
        *REJECT_COLUMNS
    )


def movements_of(classified: DataFrame) -> DataFrame:
    """Movement rows of an already classified frame."""
    return classified.where(F.col("reason").isNull()).select(*MOVEMENT_COLUMNS)


def movement_project(messages: DataFrame, strict: bool = True) -> DataFrame:
    """One text movement row per well-formed change message.

    ``op`` and ``before`` are ignored: an update carries its whole
    ``after.value``, not a difference.
    """
    return movements_of(classify_messages(messages, strict=strict))


def table_filter(movements: DataFrame, table: str = "TRANSACTION_DETAIL") -> DataFrame:
    """Movements captured from ``table``, compared exactly (case and spaces count)."""
    return movements.where(F.col("source_table") == F.lit(table))


def before_fields(before_text: str = "before_text") -> list:
    """Movement field texts of a ``before`` JSON text (nulls if not an object)."""
    parsed = F.from_json(
        F.when(F.ltrim(F.col(before_text)).startswith("{"), F.col(before_text)),
        ROW_SCHEMA,
        JSON_OPTIONS,
    )
    return [number_text(parsed[src], F.col(before_text)).alias(dst) for src, dst in ROW_FIELDS]
