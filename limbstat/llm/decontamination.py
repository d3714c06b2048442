"""Finding benchmark items inside long documents.

Containment search with MinHash signatures whose length follows the size of
the document: documents are partitioned by size, and each partition cuts the
hash range into about four times as many parts as a document has shingles. A
signature holds the smallest hash of each part, so most of an item's shingles
survive in it even where the item is a tiny part of the text. One common
minimum makes a candidate; its exact containment decides.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.llm import words
from limbstat.tables import read_table

# Bytes of benchmark text that tasks receive at once; a larger benchmark takes several passes.
BLOCK_BYTES = 32_000_000
# Items with fewer shingles are looked up among all shingles of a document.
SHORT_ITEM = 16
FILTER_BITS = 20


class Items(NamedTuple):
    """Shingle sets of the items, and each shingle, in order, with its item.

    ``short`` has, for each number of words too small for a shingle, the hashes of
    such items in order and their numbers."""

    ids: list
    sets: list[np.ndarray]
    shingles: np.ndarray
    owners: np.ndarray
    present: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _index_items(items: pa.Table, size: int) -> Items:
    texts = items["text"].combine_chunks()
    sets = words.shingle_sets(texts, size)
    lengths = np.diff(words.find_words(texts).first)
    short = {}
    for length in range(1, size):
        own = np.flatnonzero(lengths == length)
        if len(own):
            hashes = np.array([sets[k][0] for k in own], dtype=np.uint64)
            order = np.argsort(hashes, kind="stable")
            short[length] = (hashes[order], own[order])
            for k in own:
                sets[k] = sets[k][:0]
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate([np.zeros(0, dtype=np.uint64), *sets])
    order = np.argsort(shingles, kind="stable")
    present = np.zeros(1 << FILTER_BITS, dtype=bool)
    present[shingles >> np.uint64(64 - FILTER_BITS)] = True
    return Items(items["item_id"].to_pylist(), sets, shingles[order], owners[order], present, short)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Which shingles of a sorted set are the smallest of their part of the hash range."""
    parts = shingles >> np.uint64(64 - min(62, len(shingles).bit_length() + 2))
    return np.concatenate(([True], parts[1:] != parts[:-1]))


def contained_items(document: np.ndarray, items: Items, percent: int) -> list[tuple[int, int]]:
    """Items of which the document holds the given part, with the number of shared shingles."""
    known = np.flatnonzero(items.present[document >> np.uint64(64 - FILTER_BITS)])
    if not len(known):
        return []
    smallest = _signature(document)
    low = np.searchsorted(items.shingles, document[known])
    high = np.searchsorted(items.shingles, document[known], side="right")
    candidates = {int(owner) for k, a, b in zip(known, low, high) for owner in items.owners[a:b]
                  if smallest[k] or len(items.sets[owner]) < SHORT_ITEM}
    found = []
    for owner in sorted(candidates):
        wanted = items.sets[owner]
        at = np.minimum(np.searchsorted(document, wanted), len(document) - 1)
        shared = int((document[at] == wanted).sum())
        if 100 * shared >= percent * len(wanted):
            found.append((owner, shared))
    return found


def short_items(texts: pa.Array, items: Items) -> list[tuple[int, int, int]]:
    """Text and item number of each short item whose words a text has in a row, once each."""
    if not items.short:
        return []
    found = words.find_words(texts, lower=True)
    hashes, pairs = words.word_hashes(found), set()
    for length, (known, owners) in items.short.items():
        windows = words.window_hashes(hashes, length)
        at = np.flatnonzero(np.isin(windows, known))
        text = np.searchsorted(found.first, at, side="right") - 1
        within = at + length <= found.first[text + 1]
        for k, row in zip(windows[at[within]], text[within].tolist()):
            low, high = np.searchsorted(known, k), np.searchsorted(known, k, side="right")
            pairs.update((row, int(owner)) for owner in owners[low:high])
    return [(row, owner, 1) for row, owner in sorted(pairs)]


def find_leaks(documents: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least
    ``percent`` of the distinct ``size``-word shingles (A-Z lower-cased), as
    ``doc_id``, ``item_id``, ``n_shared`` and ``containment``.

    An item with fewer words has one shingle, its whole sequence, and is found
    wherever a document has these words in a row. Null and blank texts match nothing;
    repeated items and documents each give rows of their own. An item of 16
    shingles of which 75% are present is missed with a chance below 1e-7."""
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    spark, found = documents.sparkSession, None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(_index_items(part.toArrow(), size))

        def search(batches, shared=shared):
            items = shared.value
            for batch in words.steps(batches):
                rows = [(row, *hit) for row, document in enumerate(words.shingle_sets(batch.column("text"), size))
                        if len(document) for hit in contained_items(document, items, percent)]
                rows += short_items(batch.column("text"), items)
                row, owner, n = np.array(rows, dtype=np.int64).reshape(-1, 3).T
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "item_id": pa.array([items.ids[i] for i in owner], pa.int64()), "n_shared": pa.array(n),
                    "containment": pa.array([k / max(1, len(items.sets[i])) for i, k in zip(owner, n)], pa.float64())})

        rows = documents.select("doc_id", "text").mapInArrow(
            search, "doc_id long, item_id long, n_shared long, containment double")
        found = rows if found is None else found.unionAll(rows)
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored documents that contain benchmark items."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
