"""Physical plan properties of the table path."""

import os

from stocktally import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_path_has_no_python_and_broadcasts_the_dimension(spark, data_dir):
    run = jobs.counter_run(spark, os.path.join(data_dir, "sf0.01"))
    plan = plan_text(run.counters)
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan or "BroadcastExchange" in plan


def test_message_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.cdc_parse(spark, os.path.join(data_dir, "sf0.01"))
    scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line][0]
    assert "ordering_key" not in scan and "msg_id" not in scan and "publish_ts" not in scan
    assert plan_text(df).count("from_json") == 1


def test_command_line_runs_a_job(spark, data_dir, tmp_path, capsys):
    from stocktally.__main__ import job_names, main

    assert "stock_counter_backfill" in job_names() and "counter_run" not in job_names()
    assert main(["--list"]) == 0
    assert "txn_dedup:" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["top_movers", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 100


def test_dedup_reads_the_staged_messages_twice(spark, data_dir):
    """Once for the key summary and once for the rows."""
    run = jobs.counter_run(spark, os.path.join(data_dir, "sf0.001"))
    assert plan_text(run.kept).count("FileScan parquet") == 2
