"""Near-duplicate embeddings through an inverted index with product quantisation.

Vectors lie in lists around coarse centres and are coded by what remains to
their centre, one small code for each part of the dimensions. A query reads the
lists nearest to it. Table lookups give its distance to every decoded vector;
as the error of each code is known, this rules out only pairs that cannot
link. The exact cosine of the rest decides.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.operators.components import connected_components
from limbstat.session import cut_lineage
from limbstat.tables import read_table

# Distinct vectors on which the index is fitted; all vectors are indexed and searched.
SAMPLE = 20_000
MOST_LISTS = 512
PROBES = 8
PARTS, CODES = 8, 64
# Vectors and queries that one task compares at once.
TILE_VECTORS, TILE_QUERIES = 2_000, 8_000


class Index(NamedTuple):
    """Coarse centres, and for each part of the dimensions the decoded values of its codes."""

    centres: np.ndarray
    parts: list[np.ndarray]
    books: list[np.ndarray]


def _squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1), 0)


def _centres(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows; empty clusters stay where they were."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squared_distances(rows, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def fit_index(sample: np.ndarray, lists: int) -> Index:
    """Fit centres and code books on unit vectors (rows)."""
    centres = _centres(sample, lists)
    rest = sample - centres[_squared_distances(sample, centres).argmin(axis=1)]
    parts = [p for p in np.array_split(np.arange(sample.shape[1]), PARTS) if len(p)]
    return Index(centres, parts, [_centres(rest[:, p], CODES) for p in parts])


def encode(index: Index, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest lists of each vector, its codes, and the distance to its decoded form."""
    distances = _squared_distances(vectors, index.centres)
    lists = np.argsort(distances, axis=1, kind="stable")[:, :PROBES]
    rest = vectors - index.centres[lists[:, 0]]
    codes = np.stack([_squared_distances(rest[:, p], book).argmin(axis=1)
                      for p, book in zip(index.parts, index.books)], axis=1).astype(np.uint8)
    decoded = np.concatenate([book[codes[:, k]] for k, book in enumerate(index.books)], axis=1)
    return lists, codes, np.linalg.norm(rest - decoded, axis=1)


def linked_pairs(index: Index, one_list: int, queries: np.ndarray, vectors: np.ndarray, codes: np.ndarray,
                 errors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Query and vector numbers of all pairs in one list whose cosine reaches the threshold."""
    rest = queries - index.centres[one_list]
    distances = np.zeros((len(queries), len(vectors)))
    for k, (part, book) in enumerate(zip(index.parts, index.books)):
        distances += _squared_distances(rest[:, part], book)[:, codes[:, k]]
    reach = math.sqrt(2 - 2 * cosine) + 1e-6
    query, vector = np.nonzero(distances <= (reach + errors)**2)
    sure = np.concatenate([np.zeros(0, dtype=bool), *(
        np.einsum("ij,ij->i", queries[query[k:k + 100_000]], vectors[vector[k:k + 100_000]]) >= cosine
        for k in range(0, len(query), 100_000))])
    return query[sure], vector[sure]


def _groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each member's connected group."""
    group = np.arange(size)
    while True:
        before = group.copy()
        np.minimum.at(group, a, group[b])
        np.minimum.at(group, b, group[a])
        group = group[group]
        if (group == before).all():
            return group


def _units(binaries: pa.Array) -> np.ndarray:
    vectors = np.stack([np.frombuffer(b.as_py(), dtype=np.float32) for b in binaries]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _classes(embeddings: DataFrame) -> DataFrame:
    """One row for each distinct valid vector of a label: its key, smallest id and number of rows."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    valid = (F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    key = F.when(valid & F.col("vec_id").isNotNull(),
                 F.struct("label", F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("g")))
    return embeddings.select("vec_id", "label", "embedding", key.alias("key"))


def embedding_groups(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns a row for each input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest vec_id that links reach) and
    ``kept`` (whether that is the vector itself). Vectors that are null, zero or
    hold null or non-finite values, and those without label, link with nothing.
    Vectors link only with those of their own length, which have an index of their
    own. Equal vectors are searched once. A pair is missed only if neither lies near the other's
    ``PROBES`` nearest lists."""
    spark = embeddings.sparkSession
    rows = _classes(embeddings)
    classes = cut_lineage(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("embedding").alias("embedding")))
    classes = classes.withColumn("size", F.size("embedding"))
    sizes = dict(classes.groupBy("size").count().collect())
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))

    def as_binary(batches):
        for batch in batches:
            vectors = batch.column("embedding")
            yield pa.record_batch({"key": batch.column("key"), "id": batch.column("id"), "n": batch.column("n"),
                                   "size": batch.column("size"), "vector": pa.array([np.array(v.as_py(), dtype=np.float32).tobytes()
                                                       for v in vectors], pa.binary())})

    key = classes.schema["key"].dataType.simpleString()
    packed = classes.mapInArrow(as_binary, f"key {key}, id long, n long, size int, vector binary")
    # A share of each length's vectors, told by their ids' hashes, such that all together are about SAMPLE.
    share = F.create_map(*[F.lit(x) for size, count in sizes.items() for x in (size, max(100, SAMPLE / len(sizes)) / count)])
    chosen = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(2.0**53) < F.try_element_at(share, F.col("size"))
    sample = packed.where(chosen).select("size", "vector").toArrow()
    indexes = {}
    for size, count in sizes.items():
        own = sample.filter(pa.compute.equal(sample["size"], size))["vector"]
        lists = max(1, min(MOST_LISTS, round(math.sqrt(count) / 4)))
        indexes[size] = fit_index(_units(own) if len(own) else np.zeros((1, size)), lists)
    shared = spark.sparkContext.broadcast(indexes)

    def place(batches):
        for whole in batches:
            for size in pa.compute.unique(whole.column("size")).to_pylist():
                batch = whole.filter(pa.compute.equal(whole.column("size"), size))
                near, codes, errors = encode(shared.value[size], _units(batch.column("vector")))
                near = near.astype(np.int32)
                label = batch.column("key").field("label").cast(pa.string())
                for k in range(-1, near.shape[1]):
                    vector = k < 0
                    yield pa.record_batch({
                        "label": label, "size": batch.column("size"), "list": pa.array(near[:, max(k, 0)]),
                        "is_query": pa.array(np.full(len(near), not vector)), "id": batch.column("id"),
                        "n": batch.column("n"), "vector": batch.column("vector"),
                        "near": pa.array([row.tobytes() for row in near], pa.binary()),
                        "codes": pa.array([c.tobytes() if vector else None for c in codes], pa.binary()),
                        "error": pa.array(errors)})

    places = packed.mapInArrow(place, "label string, size int, list int, is_query boolean, id long, n long, "
                                      "vector binary, near binary, codes binary, error double")
    tiles = places.groupBy("label", "size", "list").agg(
        F.ceil(F.count_if(~F.col("is_query")) / TILE_VECTORS).cast("int").alias("_v"),
        F.ceil(F.count_if("is_query") / TILE_QUERIES).cast("int").alias("_q"))
    own = lambda blocks: F.array(F.pmod(F.xxhash64("id"), blocks).cast("int"))
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    tiled = (places.join(tiles.where("_v > 0 and _q > 0"), ["label", "size", "list"])
             .withColumn("v", F.explode(F.when(F.col("is_query"), every("_v")).otherwise(own(F.col("_v")))))
             .withColumn("q", F.explode(F.when(F.col("is_query"), own(F.col("_q"))).otherwise(every("_q")))))

    def compare(table: pa.Table) -> pa.Table:
        asks = table["is_query"].to_numpy()
        queries, vectors = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        if not len(queries) or not len(vectors):
            return pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()),
                             "other": pa.array([], pa.int64())})
        ask, known = queries["id"].to_numpy(), vectors["id"].to_numpy()
        unpack = lambda column, kind: np.stack([np.frombuffer(c.as_py(), dtype=kind) for c in column])
        codes = unpack(vectors["codes"], np.uint8)
        found = [np.zeros((2, 0), dtype=np.int64)]
        units, wanted = _units(vectors["vector"]), _units(queries["vector"])
        for low in range(0, len(ask), 500):
            a, b = linked_pairs(shared.value[table["size"][0].as_py()], table["list"][0].as_py(), wanted[low:low + 500], units, codes,
                                vectors["error"].to_numpy(), cosine)
            found.append(np.stack([a + low, b]))
        a, b = np.concatenate(found, axis=1)
        a, b = a[ask[a] != known[b]], b[ask[a] != known[b]]
        # A pair counts for the asking end, and for the other one too if that doesn't ask in turn.
        home, near = unpack(queries["near"], np.int32)[:, 0], unpack(vectors["near"], np.int32)
        lone = ~(near[b] == home[a][:, None]).any(axis=1)
        links = np.bincount(a, weights=vectors["n"].to_numpy()[b], minlength=len(ask)).astype(np.int64)
        back = np.bincount(b[lone], weights=queries["n"].to_numpy()[a[lone]], minlength=len(known)).astype(np.int64)
        ids, place = np.unique(np.concatenate([ask, known]), return_inverse=True)
        group = ids[_groups(len(ids), place[a], place[len(ask) + b])]
        linked, asking, asked = np.flatnonzero(group != ids), np.flatnonzero(links), np.flatnonzero(back)
        return pa.table({"id": np.concatenate([ask[asking], known[asked], ids[linked]]),
                         "n": np.concatenate([links[asking], back[asked], np.zeros(len(linked), dtype=np.int64)]),
                         "other": np.concatenate([ask[asking], known[asked], group[linked]])})

    found = cut_lineage(tiled.select("label", "size", "list", "v", "q", "is_query", "id", "n", "vector", "near", "codes",
                                     "error")
                        .groupBy("label", "size", "list", "v", "q").applyInArrow(compare, "id long, n long, other long"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("links"))
    named = (classes.select("key", "id", "n").join(links, "id", "left")
             .join(components, F.col("id") == F.col("node"), "left")
             .select("key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    return (rows.join(named, "key", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored embeddings."""
    return embedding_groups(read_table(spark, sf_dir, "embeddings"))
