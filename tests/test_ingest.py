import pytest

from limbstat.plans import ingest
from tests.helpers import assert_matches_sql

CASES = [
    (ingest.validate_crm_feed, ingest.VALIDATE_CRM_FEED_SQL),
    (ingest.validate_signal_feed, ingest.VALIDATE_SIGNAL_FEED_SQL),
    (ingest.coerce_signal_feed, ingest.COERCE_SIGNAL_FEED_SQL),
    (ingest.load_crm_csv, ingest.LOAD_CRM_CSV_SQL),
    (ingest.load_telemetry_csv, ingest.LOAD_TELEMETRY_CSV_SQL),
    (ingest.export_crm_insert_script, ingest.EXPORT_CRM_INSERT_SCRIPT_SQL),
    (ingest.export_signal_insert_script, ingest.EXPORT_SIGNAL_INSERT_SCRIPT_SQL),
    (ingest.import_crm_insert_script, ingest.IMPORT_CRM_INSERT_SCRIPT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)
