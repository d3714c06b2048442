"""Mining phrases whose words keep company more often than apart.

How often each phrase occurs is counted by sorting: pointers to every word, each
standing for the words that follow it, go through a multikey three-way quicksort.
The pointers equal in their first words form one partition, whose size is the
phrase's count; partitions too small for a frequent phrase are abandoned.

Pointers are routed to shards by their leading words, so a shard sees a phrase
whole. Behind a very common word the next ones take part too; what several shards
then know of a phrase made of such words only is added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limbstat.llm import words
from limbstat.session import cut_lineage
from limbstat.tables import read_table

LONGEST = 4
# Pointers in one shard on average, and those that a task holds to combine equal ones.
SHARD_POINTERS, HELD_POINTERS = 1_000_000, 700_000
# Very common words are broadcast; there are at most this many.
MOST_COMMON_WORDS = 2_000_000

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", 10, 11, 12, 13]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[9, 32]] = False


def _languages(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """The distinct languages of a batch and each row's number among them."""
    coded = batch.column("lang").dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs in each language."""
    def count(batches):
        for batch in words.steps(batches):
            found = words.find_words(batch.column("text"), lower=True, inside_word=_IN_WORD)
            hashes, data = words.word_hashes(found), found.data.tobytes()
            names, codes = _languages(batch)
            language = np.repeat(codes, np.diff(found.first))
            for code, name in enumerate(names):
                own = np.flatnonzero(language == code)
                distinct, sample, n = np.unique(hashes[own], return_index=True, return_counts=True)
                spans = zip(found.starts[own[sample]].tolist(), found.ends[own[sample]].tolist())
                yield pa.record_batch({"lang": pa.array([name] * len(n), pa.string()), "word": words.as_long(distinct),
                                       "text": pa.array([data[a:b] for a, b in spans], pa.binary()).cast(pa.string()),
                                       "n": pa.array(n)})

    return documents.mapInArrow(count, "lang string, word long, text string, n long").groupBy(
        "lang", "word", "text").agg(F.sum("n").alias("n"))


def leading_common(pointers: np.ndarray, common: np.ndarray) -> np.ndarray:
    """How many words of each pointer, from its first on, are very common ones."""
    if not len(common):
        return np.zeros(pointers.shape[1], dtype=np.int64)
    at = np.minimum(np.searchsorted(common, pointers), len(common) - 1)
    return np.logical_and.accumulate(common[at] == pointers, axis=0).sum(axis=0)


def _pointers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Up to four words from each word on, zero after the end of its piece, as one
    column each; and the number of its text. Pieces of one word are left out."""
    found = words.find_words(texts, lower=True, inside_word=_IN_WORD)
    hashes = words.word_hashes(found)
    breaks = np.concatenate(([0], np.cumsum(_ENDS_PIECE[found.data])))
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    joined = np.zeros(len(hashes) + LONGEST, dtype=bool)
    joined[1:len(hashes)] = (breaks[found.starts[1:]] == breaks[found.ends[:-1]]) & (text[1:] == text[:-1])
    columns, within = [hashes], np.ones(len(hashes), dtype=bool)
    padded = np.concatenate([hashes, np.zeros(LONGEST, dtype=np.uint64)])
    for k in range(1, LONGEST):
        within = within & joined[k:k + len(hashes)]
        columns.append(np.where(within, padded[k:k + len(hashes)], np.uint64(0)))
    several = columns[1] != 0
    return np.stack(columns)[:, several], text[several]


def _routed(documents: DataFrame, common, shard_bits: int) -> DataFrame:
    """Pointers of each task, equal ones combined, as one row for each language and shard."""
    def deal(name: str, parts: list[np.ndarray]) -> pa.RecordBatch:
        pointers = np.concatenate(parts, axis=1)
        lead, route = leading_common(pointers, common.value), pointers[0]
        for k in range(1, LONGEST):
            route = np.where(lead >= k, words.mix(route + pointers[k]), route)
        route = words.mix(route)
        # Shard first, then some bits of each word, so that equal pointers meet.
        order = route >> np.uint64(64 - 24)
        for column in pointers:
            order = order << np.uint64(10) | column >> np.uint64(54)
        taken = np.argsort(order)
        pointers, shard = pointers[:, taken], (route >> np.uint64(63 - shard_bits) >> np.uint64(1))[taken]
        heads = np.flatnonzero(np.concatenate(([True], (pointers[:, 1:] != pointers[:, :-1]).any(axis=0))))
        counts = np.diff(np.append(heads, pointers.shape[1])).astype(np.int64)
        pointers, shard = pointers[:, heads], shard[heads]
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        spans = list(zip(cuts, cuts[1:]))
        return pa.record_batch({
            "lang": pa.array([name] * len(spans), pa.string()), "shard": pa.array(shard[cuts[:-1]].astype(np.int64)),
            "pointers": pa.array([pointers[:, a:b].tobytes() for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())})

    def route(batches):
        held, size = {}, 0
        for batch in words.steps(batches):
            pointers, text = _pointers(batch.column("text"))
            names, codes = _languages(batch)
            for code, name in enumerate(names):
                own = pointers[:, codes[text] == code]
                if own.shape[1]:
                    held.setdefault(name, []).append(own)
                    size += own.shape[1]
            if size > HELD_POINTERS:
                yield from (deal(name, parts) for name, parts in held.items())
                held, size = {}, 0
        yield from (deal(name, parts) for name, parts in held.items())

    return documents.mapInArrow(route, "lang string, shard long, pointers binary, counts binary")


def sorted_partitions(pointers: np.ndarray, counts: np.ndarray, common: np.ndarray, least: int) -> list[tuple]:
    """Phrases of two words and more that occur ``least`` times, as a pointer that
    starts with it, the number of its words and its count.

    Shorter phrases made of common words only are returned whatever their count, as
    other shards may know more of them."""
    lead = leading_common(pointers, common)
    found, open_partitions = [], [(np.arange(len(counts)), 0)] if len(counts) else []
    while open_partitions:
        partition, depth = open_partitions.pop()
        values = pointers[depth][partition]
        pivot = values[len(values) // 2]
        lower, equal = values < pivot, values == pivot
        for rest in (partition[lower], partition[~(lower | equal)]):
            if len(rest) and (counts[rest].sum() >= least or (len(common) and (lead[rest] > depth).any())):
                open_partitions.append((rest, depth))
        if not pivot:
            continue
        partition = partition[equal]
        total = int(counts[partition].sum())
        # All pointers that start with the same four words are here, however common these are.
        if total < least and (depth + 1 == LONGEST or lead[partition[0]] <= depth):
            continue
        if depth:
            found.append((int(partition[0]), depth + 1, total))
        if depth + 1 < LONGEST:
            open_partitions.append((partition, depth + 1))
    return found


def _frequent_phrases(documents: DataFrame, common, shard_bits: int, least: int) -> DataFrame:
    """Every phrase of two to four words that occurs ``least`` times, with its count."""
    def search(table: pa.Table) -> pa.Table:
        pointers = np.concatenate([np.frombuffer(part, dtype=np.uint64).reshape(LONGEST, -1)
                                   for part in table["pointers"].to_pylist()], axis=1)
        counts = np.concatenate([np.frombuffer(part, dtype=np.int64) for part in table["counts"].to_pylist()])
        found = np.array(sorted_partitions(pointers, counts, common.value, least), dtype=np.int64).reshape(-1, 3)
        at, size = found[:, 0], found[:, 1]
        phrases = pointers[:, at].view(np.int64).T[np.arange(LONGEST) < size[:, None]]
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(at), pa.string()),
                         "words": pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), phrases),
                         "a": found[:, 2]})

    parts = _routed(documents, common, shard_bits).groupBy("lang", "shard").applyInArrow(
        search, "lang string, words array<long>, a long")
    return parts.groupBy("lang", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: l and r count the parts before and after."""
    size = F.size("words")
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k"))) \
        .withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k")))
    part = lambda side, name: counts.select("lang", F.col("words").alias(side), F.col("a").alias(name))
    joined = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    # The product may pass 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div cast(l + r as decimal(20, 0))")
    best = joined.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _without_parts(scored: DataFrame, phrases: DataFrame) -> DataFrame:
    """Phrases that mostly occur within one longer phrase are left out."""
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), "
                   "n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))")
    longer = (phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    within = 100 * F.coalesce("longer", F.lit(0)) >= 80 * F.col("a")
    return scored.join(longer, ["lang", "words"], "left").where(~within).drop("longer")


def mine_collocations(documents: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    A-Z count as a-z, and phrases don't reach over punctuation or line breaks.
    A phrase needs ``least`` occurrences and scores two million times its count over
    the sum of its two parts' counts, for the cut that makes this lowest. Returns
    ``lang`` (null becomes ``und``), ``rank``, ``phrase``, the counts ``a``, ``l`` and
    ``r``, ``n`` (words of the language) and ``score``. Null texts have no words,
    repeated rows count each, ties go by count and then by the phrase's bytes. Only
    ``text`` and ``lang`` are read."""
    spark = documents.sparkSession
    documents = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    frequent = F.col("n") >= least
    # Rare words only count towards the number of words.
    known = cut_lineage(word_counts(documents).groupBy(
        "lang", F.when(frequent, F.col("word")).alias("word"), F.when(frequent, F.col("text")).alias("text"))
        .agg(F.sum("n").alias("n")))
    totals = known.groupBy("lang").agg(F.sum("n").alias("n"))
    single = known.where("word is not null")
    total = known.agg(F.sum("n")).first()[0] or 0
    many = max(SHARD_POINTERS, total // MOST_COMMON_WORDS)
    common = single.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > many).select("word").toArrow()
    common = spark.sparkContext.broadcast(np.sort(common["word"].to_numpy().view(np.uint64)))
    phrases = cut_lineage(_frequent_phrases(documents, common, (total // SHARD_POINTERS).bit_length(), least))
    counts = phrases.unionByName(single.select("lang", F.array("word").alias("words"), F.col("n").alias("a")))
    scored = _without_parts(_scored(phrases, counts), phrases)

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= most)
    spelled = (near.select("*", F.posexplode("words").alias("k", "word")).join(single.select("lang", "word", "text"), ["lang", "word"])
               .groupBy("lang", "words", "a", "l", "r", "score")
               .agg(F.array_sort(F.collect_list(F.struct("k", "text"))).alias("spelled")))
    named = spelled.withColumn("phrase", F.array_join("spelled.text", " "))
    ranked = named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return (ranked.where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases that keep together best in each language of the stored documents."""
    return mine_collocations(read_table(spark, sf_dir, "documents", ["text", "lang"]))
