"""Approximate summaries, linked customer entities and learned signal models."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limbstat.operators.components import connected_components
from limbstat.session import cut_lineage


# --- approximate summaries -----------------------------------------------------

def approx_users_per_day(readings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact reading counts and HyperLogLog++ distinct-user estimates per day
    and prosthesis type; sketches merge map-side, so no user list is shuffled."""
    rows = readings.where(F.col("user_id").isNotNull() & F.col("signal_time").isNotNull())
    return (rows.groupBy(F.to_date("signal_time").alias("day"), "prosthesis_type")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("user_id", relative_sd).alias("approx_users")))


def approx_quantiles(readings: DataFrame, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Per muscle group, the exact count and Greenwald-Khanna quantile estimates
    of amplitude (rank error at most n / accuracy); each estimate is a value
    that occurs in the group."""
    rows = readings.where(F.col("muscle_group").isNotNull() & F.col("signal_amplitude").isNotNull())
    est = F.percentile_approx(F.col("signal_amplitude").cast("double"), list(quantiles), accuracy)
    out = rows.groupBy("muscle_group").agg(F.count(F.lit(1)).alias("n"), est.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return out.select("muscle_group", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_users(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all readings with a user id.

    One aggregation pass with map-side combining gives every user's count
    (a user with a third of the rows is one partial row per task); the total
    is a scalar subquery over those counts, so readings are scanned once."""
    per_user = (readings.where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("approx_readings")))
    total = per_user.agg(F.sum("approx_readings")).scalar()
    return per_user.where(F.col("approx_readings") >= total * F.lit(share))


# --- customer entities ------------------------------------------------------------

def _star_edges(crm: DataFrame, key: str) -> DataFrame:
    """Each id sharing a non-empty ``key`` value linked to the smallest such id:
    one edge per member, never all pairs."""
    members = (crm.where(F.col("id").isNotNull() & F.col(key).isNotNull() & (F.col(key) != ""))
               .select(key, "id").distinct())
    anchors = members.groupBy(key).agg(F.min("id").alias("anchor"))
    return (members.join(anchors, key).where(F.col("id") != F.col("anchor"))
            .select(F.col("id").alias("src"), F.col("anchor").alias("dst")))


def linked_entities(crm: DataFrame, keys=("email", "phone")) -> DataFrame:
    """Connected components of ids linked by shared keys: the smallest id of
    the component and its size, for every non-NULL id."""
    nodes = crm.where(F.col("id").isNotNull()).select("id").distinct()
    edges = None
    for key in keys:
        e = _star_edges(crm, key)
        edges = e if edges is None else edges.unionByName(e)
    components = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = (nodes.join(components, nodes["id"] == components["node"], "left")
              .select("id", F.coalesce("component", "id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("entity_id"), "size")


# --- learned models -----------------------------------------------------------------

FEATURE_NUMBERS = ["signal_frequency", "signal_duration", "signal_amplitude"]


def _numeric_features(df: DataFrame) -> DataFrame:
    """Numbers as doubles with NULL as -1 plus a missing-value flag per column."""
    out = df
    for c in FEATURE_NUMBERS:
        out = (out.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(-1.0)))
               .withColumn(f"_m_{c}", F.col(c).isNull().cast("double")))
    return out


# The forest keeps each partition of its training rows whole, at some 240 bytes a row.
TRAINING_ROWS_A_TASK = 1_000_000


def in_even_tasks(rows: DataFrame, most: int = TRAINING_ROWS_A_TASK) -> DataFrame:
    """The same rows, dealt out anew if a partition holds more than ``most`` of them."""
    sizes = rows.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
    largest, total, partitions = sizes.agg(F.max("n"), F.sum("n"), F.count(F.lit(1))).first()
    if (largest or 0) <= most:
        return rows
    return rows.repartition(max(partitions, math.ceil(total / most)))


def muscle_group_model(train: DataFrame, num_trees: int = 20, max_depth: int = 10, seed: int = 7):
    """A random forest predicting the muscle group from prosthesis type and signal values.

    Every prosthesis type needs a bin of its own, so bins follow their number."""
    prepared = _numeric_features(train.withColumn("_type", F.coalesce("prosthesis_type", F.lit("\u0000"))))
    type_index = StringIndexer(inputCol="_type", outputCol="_type_ix", handleInvalid="keep").fit(prepared)
    label_index = StringIndexer(inputCol="muscle_group", outputCol="_label", handleInvalid="error")
    features = ["_type_ix"] + [f"_f_{c}" for c in FEATURE_NUMBERS] + [f"_m_{c}" for c in FEATURE_NUMBERS]
    assemble = VectorAssembler(inputCols=features, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=num_trees,
                                    maxDepth=max_depth, maxBins=max(32, len(type_index.labels) + 1), seed=seed, subsamplingRate=0.5,
                                    predictionCol="_prediction")
    pipeline = Pipeline(stages=[type_index, label_index, assemble, forest])
    return pipeline.fit(prepared)


def predict_muscle_group(model, rows: DataFrame) -> DataFrame:
    labels = model.stages[1].labels
    prepared = _numeric_features(rows.withColumn("_type", F.coalesce("prosthesis_type", F.lit("\u0000"))))
    scored = model.transform(prepared)
    to_text = IndexToString(inputCol="_prediction", outputCol="predicted", labels=labels)
    return to_text.transform(scored)


def classify_muscle_groups(readings: DataFrame, is_test) -> DataFrame:
    """Train on the labelled rows that are not test rows and predict the test rows."""
    labelled = readings.where(F.col("muscle_group").isNotNull())
    model = muscle_group_model(in_even_tasks(labelled.where(~is_test)))
    return predict_muscle_group(model, labelled.where(is_test)).select("id", "predicted")


def anomaly_scores(readings: DataFrame, threshold: float = 5.0, accuracy: int = 1_000) -> DataFrame:
    """How unusual each reading's values are for its user and muscle group.

    Per group, the median and interquartile range of each metric come from one
    aggregation of mergeable quantile sketches; a reading's score is its
    largest robust z-score, |x - median| / (IQR / 1.349), over the metrics it
    has. Spikes barely move the median and IQR, so faults stand out."""
    keys = ["user_id", "muscle_group"]
    stats = readings.groupBy(*keys).agg(*[
        F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"_q_{c}")
        for c in FEATURE_NUMBERS])
    joined = readings.join(stats, [readings[k].eqNullSafe(stats[k]) for k in keys]) \
        .select(readings["*"], *[stats[f"_q_{c}"] for c in FEATURE_NUMBERS])
    zs = []
    for c in FEATURE_NUMBERS:
        q = F.col(f"_q_{c}")
        spread = (q[2] - q[0]) / F.lit(1.349)
        dev = F.abs(F.col(c).cast("double") - q[1])
        zs.append(F.when(F.col(c).isNull(), None)
                  .when(spread > 0, dev / spread)
                  .otherwise(F.when(dev > 0, F.lit(float(threshold) * 10)).otherwise(F.lit(0.0))))
    score = F.coalesce(F.greatest(*zs), F.lit(0.0))
    return joined.select("id", "user_id", "muscle_group", *FEATURE_NUMBERS,
                         score.alias("anomaly_score"), (score > threshold).alias("is_anomaly"))


def user_profiles(readings: DataFrame) -> DataFrame:
    """Per user: share of readings, mean amplitude and mean frequency in each
    muscle group, every group having three places of its own in the order of
    their names; 0 where the user has none."""
    names = readings.where(F.col("muscle_group").isNotNull()).select("muscle_group").distinct()
    groups = cut_lineage(names.select("muscle_group", (F.row_number().over(Window.orderBy("muscle_group")) - 1)
                                      .alias("place")))
    width = max(1, groups.count())
    cells = (readings.where(F.col("user_id").isNotNull()).groupBy("user_id", "muscle_group")
             .agg(F.count(F.lit(1)).cast("double").alias("n"),
                  F.coalesce(F.avg(F.col("signal_amplitude").cast("double")), F.lit(0.0)).alias("amplitude"),
                  F.coalesce(F.avg(F.col("signal_frequency").cast("double")), F.lit(0.0)).alias("frequency"))
             .join(groups, "muscle_group", "left"))
    users = cells.groupBy("user_id").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.when(F.col("place").isNotNull(), F.struct(
            "place", F.array("n", "amplitude", "frequency"))))).alias("cells"))
    none = F.array(*[F.lit(0.0)] * 3)
    profile = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.transform(
        F.coalesce(F.try_element_at("cells", i), none), lambda x, k: F.when(k == 0, x / F.col("total")).otherwise(x))))
    return users.select("user_id", profile.alias("profile"))


def cluster_users(readings: DataFrame, k: int = 6, seed: int = 11, max_iter: int = 1000,
                  tol: float = 1e-6) -> DataFrame:
    """Users grouped by similar profiles with k-means, iterated until the
    centres move less than ``tol``; fails if ``max_iter`` rounds do not settle them."""
    dense = user_profiles(readings).select("user_id", array_to_vector("profile").alias("_profile"))
    # The assembler stores vectors that are mostly zeros as sparse ones; centring would fill them again.
    sparse = VectorAssembler(inputCols=["_profile"], outputCol="_raw").transform(dense)
    profiles = cut_lineage(sparse.select("user_id", "_raw"))
    scale = StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed,
                    maxIter=max_iter, tol=tol)
    model = Pipeline(stages=[scale, kmeans]).fit(profiles)
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"clusters did not settle within {max_iter} rounds")
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(profiles)
    arr = vector_to_array("_features")
    dist = None
    for i, centre in enumerate(centres):
        d = F.sqrt(F.aggregate(F.zip_with(arr, F.lit(centre),
                                          lambda a, b: (a - b) * (a - b)),
                               F.lit(0.0), lambda acc, x: acc + x))
        dist = F.when(F.col("cluster") == i, d) if dist is None else dist.when(F.col("cluster") == i, d)
    return scored.select("user_id", F.col("cluster").cast("int"),
                         dist.alias("distance_to_centre"))
