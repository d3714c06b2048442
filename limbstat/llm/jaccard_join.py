"""Similarity join on word shingles with signature trees.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold. The join is exact:

1. Documents with equal sets form one class; only classes are compared.
2. Shingles have one fixed order, rare before frequent. Two similar sets must
   share several shingles among the first ones of both (the prefix rule), and
   only prefix shingles held by several classes lead to comparisons.
3. All classes that share such a shingle meet at the smallest of them. Each
   meeting is searched with a signature tree: nodes hold the OR of their
   members' bitmaps and the range of their set sizes, and a pair of nodes is
   opened only if its largest possible overlap can reach the threshold. Sets
   that meet several times are compared at their first meeting only.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limbstat.llm import words
from limbstat.operators.components import connected_components
from limbstat.session import cut_lineage
from limbstat.tables import read_table

# Cells of the table of approximate shingle counts, which every task receives.
COUNT_CELL_BITS = 18
# Shingles that one search holds at most, unless a single pair of sets has more.
MEETING_SHINGLES = 400_000
LEAF_SIZE = 32
# Prefixes are longer than one shared shingle needs by the set's size over this.
EXTRA_PREFIX = 25
# Low bits of shingles that are left out where they only lead to comparisons.
SPARED_BITS = 16


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(documents: DataFrame, size: int) -> DataFrame:
    """Set size and set id of every document; documents with equal sets share the id."""
    def measure(batches):
        for batch in words.steps(batches):
            sets = words.shingle_sets(batch.column("text"), size)
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                                   "set_id": pa.array([_set_id(s) for s in sets], pa.int64())})
    return documents.mapInArrow(measure, "doc_id long, n_shingles long, set_id long")


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_CELL_BITS)).astype(np.int64)


def _shingle_counts(documents: DataFrame, size: int) -> np.ndarray:
    """Counts of all documents' shingles, added up in a fixed number of cells."""
    def count(batches):
        cells = np.zeros(1 << COUNT_CELL_BITS, dtype=np.int64)
        for batch in words.steps(batches):
            cells += np.bincount(_cells(np.concatenate(words.shingle_sets(batch.column("text"), size))),
                                 minlength=len(cells))
        used = np.flatnonzero(cells)
        yield pa.record_batch({"cell": pa.array(used.astype(np.int32)), "n": pa.array(cells[used])})
    rows = documents.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    counts = np.zeros(1 << COUNT_CELL_BITS, dtype=np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def _prefixes(documents: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """The first shingles of each set. Of n of them, a similar set of m shingles
    has at least 1 + min(n, m) // EXTRA_PREFIX among its own first ones."""
    def select(batches):
        for batch in words.steps(batches):
            tokens, ids = [], []
            for shingles in words.shingle_sets(batch.column("text"), size):
                keep = len(shingles) + 1 - -(-percent * len(shingles) // 100) + len(shingles) // EXTRA_PREFIX
                if len(shingles):
                    order = np.argsort(counts[_cells(shingles)], kind="stable")
                    tokens.append(shingles[order[:keep]] >> np.uint64(SPARED_BITS))
                    ids.append(np.full(len(tokens[-1]), _set_id(shingles)))
            if tokens:
                yield pa.record_batch({"token": words.as_long(np.concatenate(tokens)),
                                       "set_id": pa.array(np.concatenate(ids))})
    return documents.select("text").mapInArrow(select, "token long, set_id long")


def _meetings(prefixes: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Where each set meets those that may be similar: at the smallest set that
    has one of its prefix shingles.

    Two similar sets share more than ``spare`` prefix shingles, for the
    ``spare`` of either. So a set that shares fewer with all others together
    meets none, and each set may leave out meetings that stand for up to half
    of ``spare`` shingles: one that both still attend remains."""
    leaders = (prefixes.groupBy("token").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("_last"))
               .where("leader <> _last").select("token", "leader"))
    own = Window.partitionBy("set_id")
    spare = F.floor(F.ceil(F.col("n_shingles") * percent / 100) / EXTRA_PREFIX)
    return (prefixes.join(leaders, "token").groupBy("set_id", "leader").agg(F.count(F.lit(1)).alias("_shared"))
            .join(classes.select("set_id", "n_shingles"), "set_id")
            .withColumn("_sum", F.sum("_shared").over(own.orderBy("_shared", "leader")))
            .withColumn("_total", F.sum("_shared").over(own))
            .where((F.col("_total") > spare) & (F.col("_sum") > F.floor(spare / 2)))
            .select("set_id", "leader"))


class Node(NamedTuple):
    """Rows low to high of the sorted sets, with what bounds their overlap."""

    low: int
    high: int
    bitmap: np.ndarray
    attended: np.ndarray
    least: int
    most: int
    children: tuple


def _tree(bitmaps: np.ndarray, attended: np.ndarray, sizes: np.ndarray, low: int, high: int) -> Node:
    if high - low <= LEAF_SIZE:
        return Node(low, high, np.bitwise_or.reduce(bitmaps[low:high]), np.bitwise_and.reduce(attended[low:high]),
                    sizes[low], sizes[high - 1], ())
    middle = (low + high) // 2
    halves = (_tree(bitmaps, attended, sizes, low, middle), _tree(bitmaps, attended, sizes, middle, high))
    return Node(low, high, halves[0].bitmap | halves[1].bitmap, halves[0].attended & halves[1].attended,
                sizes[low], sizes[high - 1], halves)


def _shared_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One bit for each shingle that several sets hold, so that the bits two
    sets have in common are exactly their overlap."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(held > 1) - 1
    keep = held[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    bits = np.zeros((len(sets), 64 * (1 + int((held > 1).sum()) // 64) // 8), dtype=np.uint8)
    np.bitwise_or.at(bits, (owner, column // 8), (1 << (column % 8)).astype(np.uint8))
    return bits.view(np.uint64)


def similar_sets(sets: list[np.ndarray], percent: int, weights: np.ndarray | None = None,
                 earlier: list[np.ndarray] | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect the sets as all similar pairs would, and for each set
    the total weight (1 each by default) of all sets similar to it.

    Pairs already connected through others are counted but not listed, so there
    are fewer links than sets. Two sets with a common number in ``earlier``
    have met before and are left out. Sets are sorted arrays of distinct
    shingles, none empty."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    bitmaps = _shared_bitmaps([sets[i] for i in order])
    attended = _shared_bitmaps([earlier[i] for i in order]) if earlier else np.zeros((len(sets), 1), dtype=np.uint64)
    weights = np.ones(len(sets), dtype=np.int64) if weights is None else weights[order]
    totals = np.zeros(len(sets), dtype=np.int64)
    group = np.arange(len(sets))
    links = []

    def join_leaves(one: Node, other: Node) -> None:
        left, right = slice(one.low, one.high), slice(other.low, other.high)
        used = np.flatnonzero(one.bitmap & other.bitmap)
        overlap = np.bitwise_count(bitmaps[left, None, used] & bitmaps[None, right, used]).sum(axis=2, dtype=np.int64)
        union = sizes[left, None] + sizes[None, right] - overlap
        similar = 100 * overlap >= percent * union
        similar &= ~(attended[left, None] & attended[None, right]).any(axis=2)
        if one is other:
            np.fill_diagonal(similar, False)
        else:
            totals[right] += weights[left] @ similar
        totals[left] += similar @ weights[right]
        for i, j in np.argwhere(similar & (group[left, None] != group[None, right])):
            a, b = one.low + i, other.low + j
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
                links.append((int(order[a]), int(order[b])))

    root = _tree(bitmaps, attended, sizes, 0, len(sets))
    pending = [(root, root)]
    while pending:
        one, other = pending.pop()
        if 100 * one.most < percent * other.least or 100 * other.most < percent * one.least:
            continue
        if one is not other:
            most = int(np.bitwise_count(one.bitmap & other.bitmap).sum())
            if (100 + percent) * most < percent * (one.least + other.least):
                continue
        if (one.attended & other.attended).any():
            continue
        if not one.children and not other.children:
            join_leaves(one, other)
        elif one is other:
            pending += [(one.children[0], one.children[1]), *((c, c) for c in one.children)]
        elif one.children and (not other.children or one.high - one.low >= other.high - other.low):
            pending += [(c, other) for c in one.children]
        else:
            pending += [(one, c) for c in other.children]
    found = np.zeros(len(sets), dtype=np.int64)
    found[order] = totals
    return links, found


def _links(documents: DataFrame, classes: DataFrame, meetings: DataFrame, size: int, percent: int) -> DataFrame:
    """Search each meeting. One with many shingles is cut into blocks, and each
    pair of blocks is searched by a task of its own.

    Returns edges ``a``, ``b`` that connect similar sets, and in other rows how
    many documents (``n``) of other sets are similar to the set ``set_id``."""
    members = meetings.join(classes, "set_id").select("leader", "set_id", "doc_id", "n_shingles", "n")
    blocks = (members.groupBy("leader").agg(F.sum("n_shingles").alias("_n"))
              .select(F.col("leader").alias("_leader"),
                      F.when(F.col("_n") <= MEETING_SHINGLES, 1)
                      .otherwise(F.ceil(2 * F.col("_n") / MEETING_SHINGLES)).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64("set_id"), F.col("_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda i: (F.col("_blocks") == 1) | (i != own))
    places = (members.join(blocks, F.col("leader") == F.col("_leader"))
              .withColumn("_other", F.explode(others))
              .select("set_id", "doc_id", "n", F.xxhash64("leader", F.least(own, "_other"),
                                                          F.greatest(own, "_other")).alias("place")))
    wanted = places.groupBy("doc_id", "set_id", "n").agg(F.collect_set("place").alias("places"))

    def read_sets(batches):
        for batch in words.steps(batches):
            sets = words.shingle_sets(batch.column("text"), size)
            ids = pa.array([_set_id(s) for s in sets], pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "set_id": ids, "n": batch.column("n"),
                                   "places": batch.column("places"),
                                   "shingles": pa.array([s.tobytes() for s in sets], pa.binary())}
                                  ).filter(pa.compute.equal(ids, batch.column("set_id")))

    sets = (documents.join(wanted.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "set_id", "n", "places")
            .mapInArrow(read_sets, "doc_id long, set_id long, n long, places array<long>, shingles binary"))

    def search(table: pa.Table) -> pa.Table:
        # Copies of a row bring the same set again.
        set_ids, first = np.unique(table["set_id"].to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        ids = table["doc_id"].to_numpy()
        links, totals = similar_sets([np.frombuffer(s.as_py(), dtype=np.uint64) for s in table["shingles"]], percent,
                                     table["n"].to_numpy(), [np.array(e, dtype=np.int64)
                                                             for e in table["earlier"].to_pylist()])
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        linked = np.flatnonzero(totals)
        none = lambda count: pa.nulls(count, pa.int64())
        join = lambda one, other: pa.chunked_array([one, other], pa.int64())
        return pa.table({"a": join(pa.array(ids[a]), none(len(linked))), "b": join(pa.array(ids[b]), none(len(linked))),
                         "set_id": join(none(len(a)), pa.array(set_ids[linked])),
                         "n": join(none(len(a)), pa.array(totals[linked]))})

    return (sets.select("doc_id", "set_id", "n", "shingles", "places", F.explode("places").alias("place"))
            .withColumn("earlier", F.filter("places", lambda p: p < F.col("place"))).drop("places")
            .groupBy("place").applyInArrow(search, "a long, b long, set_id long, n long"))


def jaccard_components(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by similarity, one row for each input row:
    ``doc_id``, ``n_shingles``, ``component_id``, the smallest doc_id that links
    reach, the document itself included, and ``n_links``, the number of other
    rows linked directly.

    Two documents link when 100 * overlap >= percent * union of their sets of
    ``size``-word shingles (A-Z lower-cased). A text with fewer words has one
    shingle, its whole sequence; null texts and texts without words link with
    nothing. A row without doc_id has a null component and links nothing. Only
    the columns ``doc_id`` and ``text`` are read."""
    documents = documents.select("doc_id", "text")
    sized = cut_lineage(_sets(documents, size))
    classes = (sized.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                    F.count(F.lit(1)).alias("n")))
    prefixes = _prefixes(documents, size, percent, _shingle_counts(documents, size))
    meetings = cut_lineage(_meetings(prefixes, classes, percent))
    found = cut_lineage(_links(documents, classes, meetings, size, percent))
    components = connected_components(found.where("a is not null").select("a", "b"))
    links = found.where("set_id is not null").groupBy("set_id").agg(F.sum("n").alias("_links"))
    named = (classes.join(components, F.col("doc_id") == F.col("node"), "left").join(links, "set_id", "left")
             .select("set_id", F.coalesce("component", "doc_id").alias("_component"),
                     (F.col("n") - 1 + F.coalesce("_links", F.lit(0))).alias("_links")))
    return (sized.join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .when(F.col("doc_id").isNotNull(), F.col("_component")).alias("component_id"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("_links", F.lit(0))).otherwise(0).alias("n_links")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents."""
    return jaccard_components(read_table(spark, sf_dir, "documents"))
