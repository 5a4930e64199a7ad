"""Report and summary jobs agree with their DuckDB statements on the sample tables."""

import pytest

from tallyhook.plans import reporting as rp
from tallyhook.plans import summaries as sm
from tests.compare import assert_same

CASES = [
    (rp.mailing_report_job, rp.MAILING_REPORT_SQL),
    (rp.mailing_report_summary_only_job, rp.MAILING_REPORT_SUMMARY_ONLY_SQL),
    (rp.mailings_started_between_job, rp.MAILINGS_STARTED_BETWEEN_SQL),
    (rp.select_report_buckets_job, rp.SELECT_REPORT_BUCKETS_SQL),
    (rp.pivot_mailings_job, rp.PIVOT_MAILINGS_SQL),
    (rp.instance_totals_job, rp.INSTANCE_TOTALS_SQL),
    (rp.grand_total_job, rp.GRAND_TOTAL_SQL),
    (rp.with_rates_job, rp.WITH_RATES_SQL),
    (rp.order_report_job, rp.ORDER_REPORT_SQL),
    (rp.export_report_csv_job, rp.EXPORT_REPORT_CSV_SQL),
    (sm.scan_event_table_job, sm.SCAN_EVENT_TABLE_SQL),
    (sm.countable_events_job, sm.COUNTABLE_EVENTS_SQL),
    (sm.summarize_job, sm.SUMMARIZE_SQL),
    (sm.merge_summary_job, sm.MERGE_SUMMARY_SQL),
    (sm.backfill_summary_job, sm.BACKFILL_SUMMARY_SQL),
    (sm.full_recount_summary_job, sm.FULL_RECOUNT_SUMMARY_SQL),
    (sm.summary_drift_check_job, sm.SUMMARY_DRIFT_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, sf):
    base = f"{data_root}/{sf}"
    assert_same(job(spark, base), base, sql)
