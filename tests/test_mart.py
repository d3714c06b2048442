from limbstat.plans import mart as mart_plans
from tests.helpers import assert_matches_sql


def test_signal_mart_matches_sql(spark, sf001):
    df = mart_plans.build_signal_mart(spark, sf001)
    assert df.columns == ["user_id", "user_name", "email", "prosthesis_type", "muscle_group",
                          "avg_signal_frequency", "avg_signal_duration",
                          "avg_signal_amplitude", "last_signal_time"]
    assert_matches_sql(df, sf001, mart_plans.BUILD_SIGNAL_MART_SQL)


def test_signal_mart_matches_sql_sf01(spark, sf01):
    df = mart_plans.build_signal_mart(spark, sf01)
    assert_matches_sql(df, sf01, mart_plans.BUILD_SIGNAL_MART_SQL)
