"""Rows rebuilt from changes that are made up for these tests, and from the tables."""

import os

from stocktally import jobs
from stocktally.plans.source_rows import detail_rows
from tests.conftest import change_event, messages


def row(line, value, branch=1):
    return {"branch_id_no": branch, "sku_no": 7, "transaction_id": 0, "line_no": line, "value": value}


def event(op, after=None, before=None, at=1, **extra):
    source = {"table": "TRANSACTION_DETAIL", "ts_ms": at}
    return change_event(0, 0, 0, 0, op=op, after=after, before=before, source=source, **extra)


def test_latest_change_decides(spark):
    created = event("c", row(1, 5))
    rows = [
        (1, 0, created),
        (2, 1, event("u", row(1, 6), row(1, 5), at=3)),
        (3, 2, event("u", row(1, 9), row(1, 5), at=2)),  # arrives late: an older change
        (4, 3, event("c", row(2, 1))),
        (5, 4, event("d", before=row(2, 1), at=2)),
        (6, 5, event("c", row(3, 1))),
        (7, 6, event("u", row(4, 1), row(3, 1), at=2)),  # moved to line 4
        (8, 7, event("c", row(None, 1))),
        (9, 8, event("c", row(5, None), extra_key=1)),
        (10, 9, event("t", row(6, 1))),
        (11, 10, change_event(1, 7, 0, 1, table="AUDIT_LOG")),
        (12, 11, None),
        (13, 12, event("c", row(2, 1))),  # the same text as message 4
        (14, 13, created),
    ]
    got = {(r.branch, r.line_no): (r.value, r.seq) for r in detail_rows(messages(spark, rows)).collect()}
    assert got == {("1", "1"): ("6", 2), ("1", "4"): ("1", 7), ("1", "5"): (None, 9)}


def test_redeliveries_change_nothing(spark, data_dir):
    table = jobs._messages(spark, os.path.join(data_dir, "sf0.001"))
    again = table.selectExpr(
        "seq + 1000000000 seq", "msg_id", "publish_ts", "arrival_ts + interval 30 days arrival_ts", "ordering_key", "payload"
    )
    once = sorted(map(repr, detail_rows(table).collect()))
    assert once and once == sorted(map(repr, detail_rows(table.unionByName(again)).collect()))
