import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from limbstat.operators.analytics import in_even_tasks
from limbstat.plans import analytics
from tests.helpers import duckdb_rows


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_users_within_tolerance(spark, root):
    got = {(r["day"], r["prosthesis_type"]): (r["readings"], r["approx_users"])
           for r in analytics.approx_distinct_users_per_day(spark, root).collect()}
    exact = duckdb_rows(root, analytics.APPROX_DISTINCT_USERS_PER_DAY_SQL,
                        ["day", "prosthesis_type", "readings", "approx_users"])
    assert len(got) == len(exact)
    for day, ptype, readings, users in exact:
        n, est = got[(day, ptype)]
        assert n == readings
        assert abs(est - users) <= max(0.05 * users, 2)


def test_quantiles_are_values_within_rank_tolerance(spark, root):
    readings = spark.read.parquet(f"{root}/signal_readings.parquet") \
        .where("muscle_group IS NOT NULL AND signal_amplitude IS NOT NULL")
    values = {}
    for r in readings.select("muscle_group", F.col("signal_amplitude").cast("double").alias("a")).collect():
        values.setdefault(r["muscle_group"], []).append(r["a"])
    for row in analytics.approx_amplitude_quantiles(spark, root).collect():
        vals = sorted(values[row["muscle_group"]])
        n = len(vals)
        assert row["n"] == n
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert est in vals
            lo = vals.index(est) + 1
            hi = n - vals[::-1].index(est)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_users_bounds(spark, root):
    readings = spark.read.parquet(f"{root}/signal_readings.parquet").where("user_id IS NOT NULL")
    counts = {r["user_id"]: r["count"] for r in readings.groupBy("user_id").count().collect()}
    total = sum(counts.values())
    got = {r["user_id"]: r["approx_readings"] for r in analytics.approx_heavy_users(spark, root).collect()}
    for user, n in counts.items():
        if n >= 0.01 * total:
            assert user in got
        if n < 0.005 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.001 * total


def _components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, _, _ in rows:
        parent.setdefault(i, i)
    for key in (1, 2):
        first = {}
        for r in rows:
            v = r[key]
            if v is None or v == "":
                continue
            if v in first:
                a, b = find(first[v]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[v] = r[0]
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entities_match_union_find(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    crm = spark.read.parquet(f"{root}/crm_customers.parquet").where("id IS NOT NULL")
    rows = [(r["id"], r["email"], r["phone"]) for r in crm.collect()]
    want = _components(rows)
    got = {r["id"]: (r["entity_id"], r["size"]) for r in analytics.customer_entities(spark, root).collect()}
    assert got == want


def test_entities_follow_chains(spark):
    # Made-up customers: 1-2 share an email, 2-3 a phone, 3-4 an email; 5 only blanks.
    rows = [(1, "a@x", "p1"), (2, "a@x", "p2"), (3, "c@x", "p2"), (4, "c@x", "p4"),
            (5, "", ""), (6, None, None)]
    crm = spark.createDataFrame(rows, "id int, email string, phone string")
    from limbstat.operators.analytics import linked_entities
    got = {r["id"]: (r["entity_id"], r["size"]) for r in linked_entities(crm).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}


def test_classifier_beats_type_baseline(spark, root):
    readings = spark.read.parquet(f"{root}/signal_readings.parquet").where("muscle_group IS NOT NULL")
    test = readings.where(F.col("id") % 10 == 0)
    train = readings.where(F.col("id") % 10 != 0)
    pred = analytics.muscle_group_classifier(spark, root)
    assert pred.count() == test.count()
    acc = pred.join(test, "id").select(
        F.avg((F.col("predicted") == F.col("muscle_group")).cast("double"))).first()[0]
    top = (train.groupBy("prosthesis_type", "muscle_group").count()
           .withColumn("rk", F.row_number().over(
               Window.partitionBy("prosthesis_type").orderBy(F.desc("count"), "muscle_group")))
           .where("rk = 1").select("prosthesis_type", F.col("muscle_group").alias("guess")))
    overall = train.groupBy("muscle_group").count().orderBy(F.desc("count")).first()[0]
    base = (test.join(top, test["prosthesis_type"].eqNullSafe(top["prosthesis_type"]), "left")
            .select(F.avg((F.coalesce("guess", F.lit(overall)) == F.col("muscle_group"))
                          .cast("double"))).first()[0])
    assert acc >= base + 0.02


def test_training_rows_are_dealt_out_evenly(spark):
    rows = spark.range(0, 1000, numPartitions=1)
    dealt = in_even_tasks(rows, 100)
    assert max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()) <= 110
    assert sorted(r.id for r in dealt.collect()) == list(range(1000))
    assert in_even_tasks(rows, 1000) is rows and in_even_tasks(rows.limit(0), 1).count() == 0


def test_anomaly_scores_cover_every_reading(spark, root):
    scores = analytics.signal_anomaly_scores(spark, root)
    n = spark.read.parquet(f"{root}/signal_readings.parquet").count()
    assert scores.count() == n
    assert scores.where("anomaly_score IS NULL OR anomaly_score < 0").count() == 0
    # Glitch frequencies of 65535 are far outside any group's spread.
    glitches = scores.where("signal_frequency = 65535")
    if glitches.count():
        assert glitches.where("is_anomaly").count() >= 0.9 * glitches.count()


def test_clusters_assign_every_user(spark, root):
    clusters = analytics.user_signal_clusters(spark, root)
    users = spark.read.parquet(f"{root}/signal_readings.parquet").where("user_id IS NOT NULL") \
        .select("user_id").distinct().count()
    assert clusters.count() == users
    assert clusters.select("user_id").distinct().count() == users


def test_each_muscle_group_counts_by_itself(spark):
    from limbstat.operators.analytics import cluster_users, user_profiles
    names = ["deltoid", "hypothenar", *(f"group{k}" for k in range(98))]
    rows = [(user, name, 50, 2.0) for user, name in enumerate(names)] + [(0, None, 50, 2.0)]
    readings = spark.createDataFrame(rows, "user_id int, muscle_group string, signal_frequency int, signal_amplitude double")
    profiles = {r["user_id"]: tuple(r["profile"]) for r in user_profiles(readings).collect()}
    assert len(set(profiles.values())) == 100
    assert sorted(profiles[0])[-3:] == [0.5, 2.0, 50.0] and sorted(profiles[1])[-3:] == [1.0, 2.0, 50.0]
    two = readings.where("user_id < 2 and muscle_group is not null")
    assert len({r["cluster"] for r in cluster_users(two, k=2).collect()}) == 2
