import pytest
from pyspark.sql import functions as F

from limbstat.operators import cdc as cdc_ops
from limbstat.plans import cdc
from tests.helpers import assert_matches_sql

CASES = [
    (cdc.decode_change_messages, cdc.DECODE_CHANGE_MESSAGES_SQL),
    (cdc.change_message_rejects, cdc.CHANGE_MESSAGE_REJECTS_SQL),
    (cdc.replica_latest_per_month, cdc.REPLICA_LATEST_PER_MONTH_SQL),
    (cdc.current_customers, cdc.CURRENT_CUSTOMERS_SQL),
    (cdc.restore_customers_from_snapshot, cdc.RESTORE_CUSTOMERS_FROM_SNAPSHOT_SQL),
    (cdc.customers_as_of, cdc.CUSTOMERS_AS_OF_SQL),
    (cdc.deleted_customers, cdc.DELETED_CUSTOMERS_SQL),
    (cdc.customer_change_history, cdc.CUSTOMER_CHANGE_HISTORY_SQL),
    (cdc.monthly_change_counts, cdc.MONTHLY_CHANGE_COUNTS_SQL),
    (cdc.route_change_envelopes, cdc.ROUTE_CHANGE_ENVELOPES_SQL),
    (cdc.unwrap_change_envelopes, cdc.UNWRAP_CHANGE_ENVELOPES_SQL),
    (cdc.envelopes_to_replica, cdc.ENVELOPES_TO_REPLICA_SQL),
    (cdc.merge_captured_changes, cdc.MERGE_CAPTURED_CHANGES_SQL),
    (cdc.mart_from_replica, cdc.MART_FROM_REPLICA_SQL),
    (cdc.replica_reconciliation, cdc.REPLICA_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    df = job(spark, root)
    if job is cdc.decode_change_messages:
        sql = f"SELECT * EXCLUDE (op) FROM ({sql})"
    assert_matches_sql(df, root, sql)


def test_equal_buckets_are_not_compared(spark):
    # Made-up customers; nulls that move between columns and swapped values must count as changes.
    columns = "id int, name string, email string, age int, gender string, country string, address string, phone string"
    row = lambda k, name="n", email="e": (k, name, email, k, None, "x", "y", "z")
    first = [row(k) for k in range(2000)] + [row(2000, "a", None), row(2001, "a", "b"), row(2002)]
    second = [row(k) for k in range(2000)] + [row(2000, None, "a"), row(2001, "b", "a"), row(2003)]
    one, two = (spark.createDataFrame(rows, columns) for rows in (first, second))
    left = cdc_ops.differing_rows(one, two)
    assert all({2000, 2001} <= {r["id"] for r in df.collect()} and df.count() < 20 for df in left)
    events = cdc_ops.capture_changes(one, two, F.lit(1), F.lit(2)).where("op <> 'r'").collect()
    assert {(r["id"], r["op"]) for r in events} == {(2000, "u"), (2001, "u"), (2002, "d"), (2003, "c")}
    assert [df.count() for df in cdc_ops.differing_rows(one, one)] == [0, 0]
