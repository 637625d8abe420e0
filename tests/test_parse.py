import json

import pytest

from stocktally.operators import cdc
from tests.conftest import change_event, messages

SAMPLE = (
    '{"op":"c","source":{"table":"TRANSACTION_DETAIL"},'
    '"after":{"branch_id_no":6373,"sku_no":867840,"transaction_id":12345,"value":-5}}'
)


def outcome(spark, payload):
    rows = cdc.classify_messages(messages(spark, [(1, 0, payload)])).collect()
    assert len(rows) == 1
    return rows[0]


def test_sample_message_parses(spark):
    r = outcome(spark, SAMPLE)
    assert r.reason is None
    assert (r.branch, r.sku, r.transaction_id, r.value, r.source_table, r.op) == (
        "6373", "867840", "12345", "-5", "TRANSACTION_DETAIL", "c"
    )


@pytest.mark.parametrize(
    "payload",
    [None, "", "   ", "{bad", "42", "null", '[{"op":"c"}]', "{'op':'c'}", '{"after":"x","op":"c"}',
     SAMPLE[:8], '{"op":"c","after":{"value":NaN}}', '{"op":"c",}'],
)
def test_malformed(spark, payload):
    assert outcome(spark, payload).reason == "malformed_json"


@pytest.mark.parametrize(
    "payload",
    [
        SAMPLE[:-1] + ',"ts_us":1}',
        json.dumps({"schema": {"type": "struct"}, "payload": json.loads(SAMPLE)}),
    ],
)
def test_unknown_top_level_key_is_rejected_only_in_strict_mode(spark, payload):
    assert outcome(spark, payload).reason == "unknown_field"
    lenient = cdc.classify_messages(messages(spark, [(1, 0, payload)]), strict=False).first()
    assert lenient.reason in (None, "missing_field")


@pytest.mark.parametrize(
    "payload",
    [
        '{"op":"d","after":null,"source":{"table":"TRANSACTION_DETAIL"}}',
        '{"op":"c","source":null,"after":{"branch_id_no":1,"sku_no":2,"transaction_id":3,"value":4}}',
        '{"op":"c","source":{"table":"T"},"after":{"BRANCH_ID_NO":1,"sku_no":2,"transaction_id":3,"value":4}}',
        '{"op":"c","source":{"table":"T"},"after":{"branch_id_no":1,"sku_no":2,"transaction_id":3}}',
        '{"op":"c","source":{},"after":{"branch_id_no":1,"sku_no":2,"transaction_id":3,"value":4}}',
    ],
)
def test_missing_field(spark, payload):
    assert outcome(spark, payload).reason == "missing_field"


def test_text_rules_and_tolerated_oddities(spark):
    payload = (
        '{"op":"u","ts_ms":"12","source":{"table":"T","ts_ms":1793577600123,"extra":1},'
        '"after":{"branch_id_no":"010","sku_no":"867840|2","transaction_id":5000000208,'
        '"value":1,"value":2.0,"unit_cost":"1.50"}} trailing text'
    )
    r = outcome(spark, payload)
    assert r.reason is None
    assert (r.branch, r.sku, r.transaction_id, r.value) == ("010", "867840|2", "5000000208", "2.0")
    assert r.ts_ms == 12 and r.source_ts_ms == 1793577600123


@pytest.mark.parametrize(
    "value, text",
    [(5, "5"), (-5, "-5"), (1.5, "1.5"), (5.0, "5.0"), (" 5", " 5"), (True, "true"),
     ("-3", "-3"), (9223372036854775808, "9223372036854775808")],
)
def test_value_text(spark, value, text):
    r = outcome(spark, change_event(1, 2, 3, value))
    assert r.reason is None and r.value == text


def test_rejects_and_movements_partition_messages(spark):
    payloads = [SAMPLE, "{bad", None, SAMPLE[:-1] + ',"x":1}', '{"op":"d","after":null,"source":{"table":"T"}}']
    msgs = messages(spark, [(i, i, p) for i, p in enumerate(payloads)])
    rej = {r.seq for r in cdc.cdc_rejects(msgs).collect()}
    mov = {r.seq for r in cdc.movement_project(msgs).collect()}
    assert rej.isdisjoint(mov) and rej | mov == set(range(len(payloads)))
    assert mov == {0}


def test_table_filter_is_exact(spark):
    rows = [(1, 0, change_event(1, 1, 1, 1, table=t)) for t in
            ["TRANSACTION_DETAIL", "transaction_detail", "TRANSACTION_DETAIL_ARCH", " TRANSACTION_DETAIL"]]
    rows = [(i, 0, p) for i, (_, _, p) in enumerate(rows)]
    kept = cdc.table_filter(cdc.movement_project(messages(spark, rows)))
    assert [r.seq for r in kept.collect()] == [0]


def test_before_fields_of_delete(spark):
    payload = json.dumps({
        "op": "d", "after": None, "source": {"table": "T"},
        "before": {"branch_id_no": 7, "sku_no": 8, "transaction_id": 9, "value": -2},
    })
    c = cdc.classify_messages(messages(spark, [(1, 0, payload)]), keep_before=True)
    r = c.select(*cdc.before_fields("before_text")).first()
    assert tuple(r) == ("7", "8", "9", "-2")


def test_field_mapping_is_a_parameter(spark):
    payload = json.dumps({"op": "c", "source": {"table": "T"},
                          "after": {"store": 5, "item": "x|1", "doc": 7, "qty": -2}})
    fields = (("store", "branch"), ("item", "sku"), ("doc", "transaction_id"), ("qty", "value"))
    r = cdc.classify_messages(messages(spark, [(1, 0, payload)]), fields=fields).first()
    assert r.reason is None and (r.branch, r.sku, r.transaction_id, r.value) == ("5", "x|1", "7", "-2")


def test_dimension_columns_are_parameters(spark, tmp_path):
    from stocktally.sources import read_branch_snapshots

    df = spark.createDataFrame([("2026-11-02 00:00:00", 10, 1)], "read_at string, store long, company long")
    df.write.parquet(str(tmp_path / "view"))
    snaps = read_branch_snapshots(spark, str(tmp_path / "view"), "store", "company", "read_at")
    assert [tuple(r) for r in snaps.select("branch_id", "cpy_id").collect()] == [("10", "1")]
