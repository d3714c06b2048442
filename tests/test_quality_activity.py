import pytest

from limbstat.plans import activity, quality
from tests.helpers import assert_matches_sql

CASES = [
    (quality.customer_identity, quality.CUSTOMER_IDENTITY_SQL),
    (quality.customers_without_signals, quality.CUSTOMERS_WITHOUT_SIGNALS_SQL),
    (quality.orphan_signals, quality.ORPHAN_SIGNALS_SQL),
    (quality.duplicate_signal_readings, quality.DUPLICATE_SIGNAL_READINGS_SQL),
    (quality.duplicate_crm_ids, quality.DUPLICATE_CRM_IDS_SQL),
    (quality.shared_email_groups, quality.SHARED_EMAIL_GROUPS_SQL),
    (quality.report_key_collisions, quality.REPORT_KEY_COLLISIONS_SQL),
    (quality.crm_column_profile, quality.CRM_COLUMN_PROFILE_SQL),
    (quality.signal_column_profile, quality.SIGNAL_COLUMN_PROFILE_SQL),
    (quality.clean_signal_readings, quality.CLEAN_SIGNAL_READINGS_SQL),
    (activity.prosthesis_use_retention, activity.PROSTHESIS_USE_RETENTION_SQL),
    (activity.signal_group_stats, activity.SIGNAL_GROUP_STATS_SQL),
    (activity.daily_signal_activity, activity.DAILY_SIGNAL_ACTIVITY_SQL),
    (activity.last_reading_per_user, activity.LAST_READING_PER_USER_SQL),
    (activity.top_muscle_groups, activity.TOP_MUSCLE_GROUPS_SQL),
    (activity.prosthesis_usage_by_country, activity.PROSTHESIS_USAGE_BY_COUNTRY_SQL),
    (activity.late_signal_readings, activity.LATE_SIGNAL_READINGS_SQL),
    (activity.user_signal_sessions, activity.USER_SIGNAL_SESSIONS_SQL),
    (activity.readings_with_customer_version, activity.READINGS_WITH_CUSTOMER_VERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_cleaning_clean_readings_changes_nothing(spark, sf001, tmp_path):
    once = quality.clean_signal_readings(spark, sf001, str(tmp_path))
    kept = spark.read.parquet(str(tmp_path / "signal_readings.parquet"))
    again = quality.q.clean_readings(kept, spark.read.parquet(f"{sf001}/crm_customers.parquet"))
    assert sorted(again.collect(), key=str) == sorted(once.where("status = 'kept'").collect(), key=str)
    assert spark.read.parquet(str(tmp_path / "quarantine.parquet")).count() + kept.count() == once.count()
