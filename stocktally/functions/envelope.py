"""The change-event envelope: schema, parse options and text rules.

A change event is one JSON object with the keys ``before``, ``after``,
``source``, ``op``, ``ts_ms`` and ``transaction``.  Movement fields are read
from ``after`` (and, for reports, from ``before``) as text:

* a JSON string gives its content unchanged;
* an integer gives its digits with sign;
* other numbers give their shortest decimal form, whole ones with ``.0``;
* ``true``/``false`` give those words;
* objects and arrays give their JSON text.

Spark's JSON reader renders a field declared ``string`` this way, except that it
writes large and small decimals with an exponent; ``number_text`` spells them out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default field mapping: keys of a movement row inside ``after``/``before``
# and the movement column each one fills.
ROW_FIELDS = (
    ("branch_id_no", "branch"),
    ("sku_no", "sku"),
    ("transaction_id", "transaction_id"),
    ("value", "value"),
)

CORRUPT_FIELD = "_corrupt_record"


def row_schema(fields=ROW_FIELDS) -> T.StructType:
    """``after``/``before`` as a struct of the wanted keys, all read as text."""
    return T.StructType([T.StructField(src, T.StringType()) for src, _ in fields])


ROW_SCHEMA = row_schema()

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
    ]
)

def envelope_schema(fields=ROW_FIELDS) -> T.StructType:
    """``before`` and ``transaction`` accept any JSON and are kept as JSON
    text; ``after`` and ``source`` must be objects (or null/absent)."""
    return T.StructType(
        [
            T.StructField("before", T.StringType()),
            T.StructField("after", row_schema(fields)),
            T.StructField("source", SOURCE_SCHEMA),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.StringType()),
            T.StructField("transaction", T.StringType()),
            T.StructField(CORRUPT_FIELD, T.StringType()),
        ]
    )


ENVELOPE_SCHEMA = envelope_schema()

# Same envelope, but ``after`` and ``source`` kept as JSON text so that their
# keys can be profiled.
RAW_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("after", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# Strict JSON: double quotes only, no NaN/Infinity, no comments.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

# An optional sign followed by ASCII digits only, anchored at both ends
# (``\z`` so that a trailing newline does not pass).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def parse_envelope(payload: Column, fields=ROW_FIELDS) -> Column:
    """Decode a payload column into the envelope struct (null for null/empty)."""
    return F.from_json(payload, envelope_schema(fields), JSON_OPTIONS)


def bigint_text(text: Column) -> Column:
    """The 64-bit integer a text spells, or null.

    Only an optional sign and ASCII digits qualify; ``1.5``, ``5.0``, `` 5``,
    ``true`` and values outside the bigint range give null.  Values are never
    rounded.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


# How the JSON reader writes decimals from 10^7 up and below 10^-3.
_WITH_EXPONENT = r"\A(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z"


def _is_string(text: Column, document: Column) -> Column:
    """Whether the document spells ``text`` as a JSON string."""
    return F.contains(document, F.concat(F.lit('"'), text, F.lit('"')))


def number_text(text: Column, document: Column) -> Column:
    """A field's text with numbers in decimal form; strings of the document stay as they are."""
    part = [F.regexp_extract(text, _WITH_EXPONENT, group) for group in range(5)]
    digits = F.concat(part[2], F.regexp_replace(part[3], "0+$", ""))
    point = part[4].cast("int") + 1
    padded = F.rpad(digits, F.greatest(point, F.length(digits)), F.lit("0"))
    rest = F.substring(padded, point + 1, F.length(padded))
    spelled = F.when(
        point > 0, F.concat(F.substring(padded, F.lit(1), point), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    ).otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
    return F.when(text.rlike(_WITH_EXPONENT) & ~_is_string(text, document), F.concat(part[1], spelled)).otherwise(text)


def epoch_ms_text(text: Column, document: Column) -> Column:
    """A bigint from a whole number in any spelling or a digit string (``ts_ms`` fields), else null."""
    spelled = number_text(text, document)
    whole = spelled.rlike(r"\A-?[0-9]+\.0\z") & ~_is_string(text, document)
    return F.when(spelled.rlike(r"\A-?[0-9]+\z"), spelled.try_cast("bigint")).when(
        whole, F.substring_index(spelled, ".", 1).try_cast("bigint")
    )


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, sub-millisecond digits truncated."""
    return F.unix_millis(ts)


def split_counter_key(key: Column, separator: str = "|") -> tuple[Column, Column, Column]:
    """Branch, company and SKU parts of ``branch|company|sku``.

    The SKU is everything after the second separator, pipes included.  Parts
    after a missing separator are null.
    """
    width = len(separator)
    first = F.instr(key, separator)
    branch = F.when(first > 0, F.substring_index(key, separator, 1)).otherwise(key)
    rest = F.when(first > 0, F.substr(key, first + width))
    second = F.instr(rest, separator)
    company = F.when(second > 0, F.substring_index(rest, separator, 1)).otherwise(rest)
    sku = F.when(second > 0, F.substr(rest, second + width))
    return branch, company, sku
