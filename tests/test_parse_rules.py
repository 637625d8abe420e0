"""The JVM-side parser against an independent Python reading of the rules,
over every message of the sf0.01 and odd tables."""

import json
import os
from decimal import Decimal

import pytest

from stocktally.operators import cdc
from stocktally.sources import read_messages, table_path
from tests.conftest import change_event, messages

ENVELOPE = {"before", "after", "source", "op", "ts_ms", "transaction"}
FIELDS = [("branch_id_no", "branch"), ("sku_no", "sku"), ("transaction_id", "transaction_id"), ("value", "value")]


def _reject_constant(name):
    raise ValueError(name)


def text(v):
    """Text of a JSON scalar."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, str):
        return v
    spelled = format(Decimal(repr(v)), "f")
    return spelled if "." in spelled else spelled + ".0"


def python_reading(payload):
    if payload is None or payload.strip() == "":
        return "malformed_json", None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(payload.lstrip())
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    after, source = obj.get("after"), obj.get("source")
    if not isinstance(after, (dict, type(None))) or not isinstance(source, (dict, type(None))):
        return "malformed_json", None
    if set(obj) - ENVELOPE:
        return "unknown_field", None
    fields = {dst: text((after or {}).get(src)) for src, dst in FIELDS}
    fields["source_table"] = text((source or {}).get("table"))
    if after is None or source is None or any(v is None for v in fields.values()):
        return "missing_field", fields
    return None, fields


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_parser_agrees_with_python_reading(spark, data_dir, tables):
    msgs = read_messages(spark, table_path(os.path.join(data_dir, tables), "cdc_messages"))
    got = {r.seq: r for r in cdc.classify_messages(msgs).collect()}
    mismatches = []
    for seq, r in got.items():
        reason, fields = python_reading(r.payload)
        if reason != r.reason:
            mismatches.append((seq, reason, r.reason, r.payload[:120] if r.payload else r.payload))
            continue
        if fields:
            for name, expected in fields.items():
                if expected != getattr(r, name):
                    mismatches.append((seq, name, expected, getattr(r, name)))
    assert mismatches == []


def test_numbers_in_any_spelling(spark):
    numbers = [5000000208.0, 0.0001, -1.5e-7, 1.5e7, -12345678.25, 1e22, 1.2345678901234567e10, 0.001, 2.0, 0.0]
    strings = ["5.0E9", "1.0E-4", "1e3"]
    rows = [(i, 0, change_event(10, 1, i, v)) for i, v in enumerate(numbers + strings)]
    got = {r.seq: r.value for r in cdc.cdc_parse(messages(spark, rows)).collect()}
    assert got == {i: text(v) for i, v in enumerate(numbers + strings)}


def test_times_from_whole_numbers_and_digit_strings(spark):
    times = {1793577600000: 1793577600000, 1793577600000.0: 1793577600000, "17": 17, "17.0": None, 17.5: None, "1.7E12": None}
    rows = [(i, 0, change_event(10, 1, 1, 1, ts_ms=v)) for i, v in enumerate([*times, 1793577600000.0])]
    got = {r.seq: r.ts_ms for r in cdc.cdc_parse(messages(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == [*times.values(), 1793577600000]
