import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal as D

import pytest
from limbstat.plans import reports
from tests.helpers import assert_matches_sql

CASES = [
    (reports.report_for_email, reports.REPORT_FOR_EMAIL_SQL),
    (reports.report_for_user_id, reports.REPORT_FOR_USER_ID_SQL),
    (reports.report_positions, reports.REPORT_POSITIONS_SQL),
    (reports.report_row_counts, reports.REPORT_ROW_COUNTS_SQL),
    (reports.report_cache_lookup, reports.REPORT_CACHE_LOOKUP_SQL),
    (reports.read_report_cache, reports.READ_REPORT_CACHE_SQL),
    (reports.report_display_rows, reports.REPORT_DISPLAY_ROWS_SQL),
    (reports.report_request_stats, reports.REPORT_REQUEST_STATS_SQL),
    (reports.publish_report_documents, reports.PUBLISH_REPORT_DOCUMENTS_SQL),
    (reports.stale_report_documents, reports.STALE_REPORT_DOCUMENTS_SQL),
    (reports.publish_mart_runs, reports.PUBLISH_MART_RUNS_SQL),
    (reports.backfill_mart_history, reports.BACKFILL_MART_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def page_line(line):
    """A line as the page shows it, put together without Spark."""
    plain = lambda v: "" if v is None else f"{v:f}".rstrip("0").rstrip(".") if "." in f"{v:f}" else f"{v:f}"
    amplitude, time = line.get("avg_signal_amplitude"), line.get("last_signal_time") or ""
    try:
        time = dt.datetime.fromisoformat(time).strftime("%Y-%m-%d %H:%M:%S")
    except ValueError:
        pass
    return (*[line.get(c) for c in ("id", "user_name", "email", "prosthesis_type", "muscle_group")],
            plain(line.get("avg_signal_frequency")), plain(line.get("avg_signal_duration")),
            "" if amplitude is None else str(amplitude.quantize(D("0.001"), ROUND_HALF_UP)), time)
