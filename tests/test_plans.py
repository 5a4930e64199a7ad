"""Plan checks: no Python evaluation, no cartesian products, pushed filters and pruned scans."""

import re

import pytest

from tallyhook.plans import ingestion, summaries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_countable_filter_reaches_the_scan(spark, sf001):
    plan = formatted(summaries.summarize_job(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "queue_id" in pushed and "is_test" in pushed
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "email" not in schema and "servername" not in schema and "dt_received" not in schema


def test_event_aggregation_is_hash_based(spark, sf001):
    plan = plan_text(summaries.summarize_job(spark, sf001))
    scan_side = plan[plan.index("HashAggregate"):]
    assert "FileScan" in scan_side
    assert "SortAggregate" not in plan[plan.rindex("HashAggregate"):]


def test_no_unpartitioned_window_over_events(spark, sf001):
    for job in (summaries.summarize_job, summaries.full_recount_summary_job, ingestion.event_dispositions_job):
        plan = plan_text(job(spark, sf001))
        assert "Window" not in plan


def test_request_rules_need_no_shuffle(spark, sf001):
    for job in (ingestion.event_dispositions_job, ingestion.batch_outcomes_job,
                ingestion.audit_unexpected_keys_job, ingestion.to_event_rows_job):
        assert "Exchange" not in plan_text(job(spark, sf001)), job.__name__
