"""Physical plans: the shapes that keep the jobs parallel and skew-safe at scale."""

import os

import pytest

from txlake.plans import history, lake_jobs


def _plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_silver_plan_shape(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = _plan_text(lake_jobs.silver_transactions(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "EvalPython" not in text
    assert text.count("WindowGroupLimit") >= 4, "partial and final group limits for both passes"
    assert "BroadcastHashJoin" in text, "the sized cutoff table is broadcast even without static statistics"
    assert "SortMergeJoin" not in text
    windows = [line for line in text.splitlines() if "windowspecdefinition(" in line]
    assert windows
    for line in windows:
        keys = line.split("windowspecdefinition(", 1)[1]
        assert keys.startswith("batch_id#") and ("event_id#" in keys or "transaction_id#" in keys), "no window over a whole batch"


def test_gold_aggregates_partially_before_the_shuffle(spark, folder):
    text = _plan_text(lake_jobs.gold_window_metrics(spark, folder))
    assert "partial_count" in text and "partial_sum" in text


def test_reports_read_only_needed_columns(spark, folder):
    df = history.report_silver_top_customers(spark, folder)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:bigint,amount:double>" in text
