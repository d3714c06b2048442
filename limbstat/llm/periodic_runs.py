"""Finding and collapsing stretches of text that repeat themselves word by word.

A run is a stretch of at least 24 words, and three times its smallest period,
that can't be made longer. Long documents are no single piece of work:

1. Periods are grouped in octaves. For each, a document is exploded into
   overlapping tiles whose length follows the period, one around every border of
   a block; blocks that don't recur at a distance of the octave need no tile.
2. Each tile is solved on its own. Z-functions to the right and left of its
   border tell for every period of the octave how far it holds.
3. These fragments are shuffled by document and period and stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limbstat.llm import words

# The least words of a run, and how often its period fits at least.
SHORTEST, REPEATS = 24, 3
# Words of tiles in one batch.
BATCH_WORDS = 500_000


def octaves(longest: int) -> Iterator[tuple[int, int]]:
    """Block length and lowest period of each octave; periods end below two blocks.

    A run of such a period always holds a whole block and its next copy."""
    block, low = 8, 1
    while REPEATS * low <= longest:
        yield block, low
        block, low = 2 * block, 2 * block


def _borders_to_solve(first: np.ndarray, hashes: np.ndarray, block: int, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and place of each block that recurs at a distance of the octave.

    ``hashes`` has the hash of the block that starts at each word."""
    counts = np.maximum((np.diff(first) - low - block) // block + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    border = first[text] + block * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    farthest = first[text + 1] - block - border
    periods = np.arange(low, 2 * block)
    places = np.minimum(border[:, None] + periods, len(hashes) - 1) if len(text) else np.zeros((0, 1), dtype=np.int64)
    recurs = ((hashes[places] == hashes[border, None]) & (periods <= farthest[:, None])).any(axis=1) if len(text) \
        else np.zeros(0, dtype=bool)
    return text[recurs], border[recurs]


def _tiles(documents: DataFrame) -> DataFrame:
    """The words around each border that needs solving; ``start`` is the first one's
    number in its document, ``border`` the border's place in the tile."""
    def explode(batches):
        for batch in words.steps(batches):
            found = words.find_words(batch.column("text"))
            hashes, first = words.word_hashes(found), found.first
            longest = int(np.diff(first).max())
            if longest < SHORTEST:
                continue
            blocks = words.window_hashes(hashes, 8)
            for block, low in octaves(longest):
                if block > 8:
                    blocks = words.mix(blocks[:-block // 2] + words.mix(blocks[block // 2:]))
                if not len(blocks):
                    break
                text, border = _borders_to_solve(first, blocks, block, low)
                begin = np.maximum(border - block, first[text])
                size = np.minimum(border + 4 * block, first[text + 1]) - begin
                filled = np.cumsum(size) // BATCH_WORDS
                for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(filled)) + 1):
                    if not len(part):
                        continue
                    ends = np.cumsum(size[part])
                    taken = np.repeat(begin[part] - ends + size[part], size[part]) + np.arange(ends[-1])
                    yield pa.record_batch({
                        "row": batch.column("_row").take(pa.array(text[part])),
                        "block": pa.array(np.full(len(part), block)), "low": pa.array(np.full(len(part), low)),
                        "start": pa.array(begin[part] - first[text[part]]), "border": pa.array((border - begin)[part]),
                        "words": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32),
                                                          words.as_long(hashes[taken]))})

    return documents.select("text", "_row").mapInArrow(
        explode, "row long, block long, low long, start long, border long, words array<long>")


def z_function(values: list) -> list[int]:
    """For each place, how many values from there on equal those at the start."""
    size, low, high = len(values), 0, 0
    same = [0] * size
    for k in range(1, size):
        n = min(high - k, same[k - low]) if k < high else 0
        while k + n < size and values[n] == values[k + n]:
            n += 1
        same[k] = n
        if k + n > high:
            low, high = k, k + n
    return same


def periods_at_border(tile: list, border: int, block: int, low: int) -> list[tuple[int, int, int]]:
    """Periods of the octave by which the whole block at the border recurs, each with
    the first word from which on and the one up to which words equal those a period later."""
    after = z_function(tile[border:])
    end = min(len(tile), border + 2 * block)
    before = z_function([*tile[:border][::-1], None, *tile[:end][::-1]])
    return [(period, border - before[border + 1 + end - border - period], border + after[period])
            for period in range(low, min(2 * block, len(after))) if after[period] >= block]


def _stitched(row: np.ndarray, period: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """Fragments of one document and period that touch, as one."""
    order = np.lexsort((low, period, row))
    row, period, low, high = row[order], period[order], low[order], high[order]
    group = np.cumsum(np.concatenate(([0], (row[1:] != row[:-1]) | (period[1:] != period[:-1]))))
    span = int(high.max()) + 1
    reach = np.maximum.accumulate(high + group * span) - group * span
    heads = np.flatnonzero(np.concatenate(([True], (group[1:] != group[:-1]) | (low[1:] > reach[:-1]))))
    return [row[heads], period[heads], low[heads], np.maximum.reduceat(high, heads)]


def _fragments(tiles: DataFrame) -> DataFrame:
    def solve(batches):
        for batch in batches:
            found = []
            for row, block, low, start, border, tile in zip(*(c.to_pylist() for c in batch.columns)):
                found += [(row, period, start + a, start + b) for period, a, b in periods_at_border(tile, border, block, low)]
            if found:
                yield pa.record_batch(list(map(pa.array, _stitched(*np.array(found, dtype=np.int64).T))),
                                      names=["row", "period", "low", "high"])

    return tiles.mapInArrow(solve, "row long, period long, low long, high long")


def _runs(documents: DataFrame) -> DataFrame:
    """All runs, as start, length and smallest period, of documents told apart by ``_row``."""
    by_place = Window.partitionBy("row", "period").orderBy("low", "high")
    reach = F.max("high").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("low") <= reach, 0).otherwise(1)
    stretches = (_fragments(_tiles(documents)).withColumn("starts", starts)
                 .withColumn("stretch", F.sum("starts").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("row", "period", "stretch").agg(F.min("low").alias("start"), F.max("high").alias("high")))
    length = F.col("high") + F.col("period") - F.col("start")
    # A stretch also has the multiples of its smallest period.
    return (stretches.withColumn("length", length)
            .where(F.col("length") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period")))
            .groupBy("row", "start", "length").agg(F.min("period").alias("period")))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Cut each run down to its first period.

    Returns ``doc_id``, ``text`` (the words that stay, joined by single spaces),
    ``n_words`` before, and ``runs``, an array of start (word number), length and
    period, in this order. A word stays unless a run holds it after the run's first
    period. A null text has no words and becomes empty. Rows that repeat are each
    returned; other columns are not read, whatever their names."""
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    runs = _runs(documents).groupBy(F.col("row").alias("_row")).agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))

    def cut(batches):
        for batch in words.steps(batches):
            found = words.find_words(batch.column("text"))
            stays = np.ones(len(found.starts), dtype=bool)
            for first, runs in zip(found.first.tolist(), batch.column("runs").to_pylist()):
                for run in runs or ():
                    stays[first + run["start"] + run["period"]:first + run["start"] + run["length"]] = False
            runs = pa.compute.if_else(batch.column("runs").is_null(), pa.scalar([], batch.column("runs").type),
                                      batch.column("runs"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": words.joined_words(found, stays),
                                   "n_words": pa.array(np.diff(found.first)), "runs": runs})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.join(runs.hint("shuffle_hash"), "_row", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {kind}, text string, n_words long, runs array<struct<start:long,length:long,period:long>>")
