"""Jobs against the DuckDB SQL that states their result, on the sf0.01 tables."""

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from stocktally import jobs
from stocktally.sql import oracle_queries

TABLES = ["cdc_messages", "branch_snapshots", "counter_snapshot", "lookup_requests"]


def normalise(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(v)
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(normalise(x) for x in r) for r in rel.fetchall()), key=repr)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    cols, expected = duck_rows(folder, oracle_queries()[name])
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(normalise(x) for x in r) for r in df.select(*cols).collect()), key=repr)
    assert got == expected
