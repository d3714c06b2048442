"""Plan shape checks: work stays in the JVM, scans read only what they need,
and the heavy aggregations combine map-side before any shuffle or join."""

import pytest
from limbstat.plans import activity, cdc, ingest, mart, quality
from limbstat.plans import reports as report_plans

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")

JOBS = [mart.build_signal_mart, quality.signal_column_profile, quality.duplicate_crm_ids,
        activity.user_signal_sessions, activity.late_signal_readings, activity.last_reading_per_user,
        cdc.decode_change_messages, cdc.replica_latest_per_month, cdc.customer_change_history,
        cdc.replica_reconciliation, cdc.envelopes_to_replica, ingest.load_crm_csv,
        ingest.coerce_signal_feed, ingest.import_crm_insert_script,
        report_plans.read_report_cache, report_plans.report_request_stats]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_mart_prunes_columns_and_aggregates_before_the_join(spark, sf001):
    df = mart.build_signal_mart(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    executed = plan_text(df)
    assert "partial_sum" in executed and "partial_max" in executed
    assert "struct<id:int,name:string,email:string>" in executed
    join_at = text.find("Join LeftOuter")
    assert join_at >= 0 and text.find("Aggregate", join_at) > join_at


def test_newest_version_uses_an_aggregate_not_a_window(spark, sf001):
    text = plan_text(cdc.current_customers(spark, sf001))
    assert "Window" not in text
    assert "partial_max" in text


def rows_scanned(df):
    """How many rows the plan's scan gave, after a run."""
    df.collect()
    nodes, found = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            found += node.metrics().apply("numOutputRows").value()
        children = node.children()
        nodes += [children.apply(k) for k in range(children.size())]
    return found
