import os

import pytest

from limbstat.plans import warehouse
from tests.helpers import assert_matches_sql, normalise_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_matches_sql_and_leaves_nothing(spark, data_root, folder, tmp_path):
    root, target = f"{data_root}/{folder}", str(tmp_path)
    account = warehouse.erase_deleted_customers(spark, root, target)
    assert_matches_sql(account, root, warehouse.ERASE_DELETED_CUSTOMERS_SQL)
    for name, counted in (("crm_customers", "customer_rows"), ("signal_readings", "readings")):
        before, after = (spark.read.parquet(f"{path}/{name}.parquet").count() for path in (root, target))
        assert before - after == sum(r[counted] for r in account.collect())

    os.symlink(f"{root}/change_messages.parquet", f"{target}/change_messages.parquet")
    again = warehouse.erase_deleted_customers(spark, target, str(tmp_path / "again")).collect()
    assert {r["id"] for r in again} == {r["id"] for r in account.collect()}
    assert all(r["customer_rows"] == r["readings"] == r["documents"] == 0 for r in again)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_matches_sql_and_can_be_retried(spark, data_root, folder, tmp_path):
    root, database = f"{data_root}/{folder}", f"nightly_{folder.replace('.', '_')}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}'")
    first = warehouse.refresh_warehouse(spark, root, database)
    assert_matches_sql(first, root, warehouse.REFRESH_WAREHOUSE_SQL)
    rows = normalise_rows(spark_rows(first))
    sizes = [spark.table(f"{database}.{name}").count() for name in ("crm_customers", "signal_readings", "signal_mart")]
    rejected = spark.table(f"{database}.rejected_files").count()
    assert normalise_rows(spark_rows(warehouse.refresh_warehouse(spark, root, database))) == rows
    assert sizes == [spark.table(f"{database}.{name}").count()
                     for name in ("crm_customers", "signal_readings", "signal_mart")]
    assert rejected == spark.table(f"{database}.rejected_files").count()
