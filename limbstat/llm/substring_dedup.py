"""Removing passages that occur earlier in the corpus.

Every run of ``window`` words that also starts earlier, in a document of smaller
id or before it in the same one, loses its words. To find such runs without
comparing all of them:

0. A copy of an earlier document's whole text repeats it from end to end, so
   only the earliest copy of each text is searched.
1. Each window is named by the smallest hash of the short word runs in it.
   Equal windows have equal names, and neighbours mostly share theirs, so there
   are few names; those that occur once are out.
2. Passages around recurring names are dealt to shards by name. A shard
   confirms which windows recur, compiles them into an Aho-Corasick automaton
   and streams its passages through it to locate every occurrence.
3. The words found are cut out of the documents' texts.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from limbstat.llm import words
from limbstat.session import cut_lineage
from limbstat.tables import read_table

NAME_WORDS = 8
# Passages in one shard, on average.
SHARD_PASSAGES = 10_000
# Windows of names that occur more often are dealt one by one, by their own hash.
FREQUENT_NAME = 2_000
# Bytes of passages that a task compares with each other before it deals them out.
HELD_BYTES = 32_000_000


def _windows(first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and first word of every window that lies within one text."""
    counts = np.maximum(np.diff(first) - window + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, np.arange(len(text)) + (first[:-1] - (np.cumsum(counts) - counts))[text]


def _named_runs(found: words.Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows of one name: text, first window, number of
    windows, name, and whether windows of the run may equal each other."""
    text, at = _windows(found.first, window)
    if not len(at):
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool))
    size = min(NAME_WORDS, window)
    grams, span, width = words.window_hashes(hashes, size), window - size + 1, 1
    lowest = grams
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    if span > width:
        lowest = np.minimum(lowest[:width - span], lowest[span - width:])
    repeats = np.zeros(len(grams) + 1, dtype=np.int64)
    for shift in range(1, span + 1):
        repeats[1:len(grams) - shift + 1] |= grams[:-shift] == grams[shift:]
    repeats = np.cumsum(repeats)
    names = lowest[at]
    heads = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]) | (text[1:] != text[:-1]))))
    counts = np.diff(np.append(heads, len(at)))
    start = at[heads]
    periodic = repeats[np.minimum(start + counts + span - 1, len(grams))] > repeats[start]
    return text[heads], start, counts, names[heads], periodic


def _later_copies(documents: DataFrame) -> DataFrame:
    """``_row`` of each row whose whole text an earlier document has, too."""
    # Two hashes, as a row taken for a copy by mistake would lose all its text.
    texts = documents.select("_order", "_row", F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"))
    earliest = texts.groupBy("one", "two").agg(F.min(F.struct("_order", "_row")).alias("first"),
                                               F.max("_row").alias("last"), F.min("_row").alias("least"))
    several = earliest.where("last > least").select("one", "two", "first._row")
    return (texts.join(several.withColumnRenamed("_row", "first"), ["one", "two"]).where("_row != first")
            .select("_row", F.lit(True).alias("_copy")).distinct())


def _names(documents: DataFrame, window: int) -> DataFrame:
    def read(batches):
        for batch in words.steps(batches):
            found = words.find_words(batch.column("text"))
            text, _, _, names, periodic = _named_runs(found, words.word_hashes(found), window)
            yield pa.record_batch({"row": batch.column("_row").take(pa.array(text)), "name": words.as_long(names),
                                   "n": pa.array(1 + periodic.astype(np.int64))})
    return documents.select("text", "_row").mapInArrow(read, "row long, name long, n long")


def _hold_back_repeats(passages: list[tuple]) -> list[tuple]:
    """Of equal passages keep the text of the earliest only. The others are
    known to be repeats; they go on without text, dealt by their document.
    The earliest one read again from a copy of its row is no repeat and adds nothing."""
    passages.sort(key=lambda p: (p[0], p[5], *p[1:4]))
    kept, last, earliest = [], None, None
    for passage in passages:
        key, order, row, start, windows, content = passage
        if (key, content) != last:
            kept.append(passage)
            last, earliest = (key, content), (row, start)
        elif (row, start) != earliest:
            kept.append((row, order, row, start, windows, None))
    return kept


def _passages(marked: DataFrame, window: int) -> DataFrame:
    """The text around each recurring name, with the key that deals it to a shard."""
    names = ("key", "order", "row", "start", "windows", "passage")

    def read(batches):
        held, size = [], 0
        for batch in words.steps(batches):
            found = words.find_words(batch.column("text"))
            hashes = words.word_hashes(found)
            text, start, counts, name, _ = _named_runs(found, hashes, window)
            marks = [np.array(m or [], dtype=np.int64) for m in batch.column("names").to_pylist()]
            frequent = [set(m or ()) for m in batch.column("frequent").to_pylist()]
            order = batch.column("_order").to_pylist()
            row, data, borders = batch.column("_row").to_pylist(), found.data.tobytes(), found.first
            name = name.view(np.int64)
            cuts = np.searchsorted(text, np.arange(len(marks) + 1))
            wanted = np.concatenate([np.zeros(0, dtype=np.int64), *(
                low + np.flatnonzero(np.isin(name[low:high], mark)) for low, high, mark in zip(cuts, cuts[1:], marks)
                if len(mark))])
            single = words.window_hashes(hashes, window).view(np.int64)
            for k in wanted.tolist():
                t, s, n, key = int(text[k]), int(start[k]), int(counts[k]), int(name[k])
                parts = [(int(single[i]), i, 1) for i in range(s, s + n)] if key in frequent[t] else [(key, s, n)]
                for key, s, n in parts:
                    content = data[found.starts[s]:found.ends[s + n + window - 2]]
                    held.append((key, order[t], row[t], s - int(borders[t]), n, content))
                    size += len(content)
            if size > HELD_BYTES:
                yield pa.record_batch(list(map(pa.array, zip(*_hold_back_repeats(held)))), names=names)
                held, size = [], 0
        if held:
            columns = [pa.array(c, pa.binary() if k == 5 else pa.int64())
                       for k, c in enumerate(zip(*_hold_back_repeats(held)))]
            yield pa.record_batch(columns, names=names)

    return marked.mapInArrow(read, "key long, order long, row long, start long, windows long, passage binary")


def locate_repeats(passages: pa.Array, order: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """Windows that also start earlier, as (passage number, window number) rows.

    ``order`` and ``start`` give each passage's document and its first word there."""
    found = words.find_words(passages)
    hashes = words.word_hashes(found)
    text, at = _windows(found.first, window)
    values = words.window_hashes(hashes, window)
    documents, positions = order[text], start[text] + at - found.first[text]
    earliest = np.lexsort((positions, documents, values[at]))
    heads = np.flatnonzero(np.concatenate(([True], np.diff(values[at][earliest]) != 0)))[: len(at)]
    recurring = heads[np.diff(np.append(heads, len(at))) > 1]
    if not len(recurring):
        return np.zeros((0, 2), dtype=np.int64)
    # One character for each word; the window's full hash settles rare mix-ups.
    letters = ((hashes >> np.uint64(44)) + np.uint64(0x10000)).astype("<u4").tobytes().decode("utf-32-le")
    phrases: dict[str, list] = {}
    for k in earliest[recurring].tolist():
        phrases.setdefault(letters[at[k]:at[k] + window], []).append(
            (int(values[at[k]]), (int(documents[k]), int(positions[k]))))
    automaton = ahocorasick.Automaton()
    for phrase, firsts in phrases.items():
        automaton.add_word(phrase, firsts)
    automaton.make_automaton()
    repeats, borders, values = [], found.first.tolist(), values.tolist()
    for number, (low, high) in enumerate(zip(borders, borders[1:])):
        document, begin = int(order[number]), int(start[number])
        for end, firsts in automaton.iter(letters[low:high]):
            k = end - window + 1
            for value, first in firsts:
                if value == values[low + k] and first != (document, begin + k):
                    repeats.append((number, k))
    return np.array(repeats, dtype=np.int64).reshape(-1, 2)


def _repeated_words(passages: DataFrame, shards: int, window: int) -> DataFrame:
    def search(table: pa.Table) -> pa.Table:
        known = pa.compute.is_null(table["passage"])
        whole, rest = table.filter(known), table.filter(pa.compute.invert(known))
        # Different texts of one doc_id, or without any, are documents of their own.
        _, document = np.unique(np.stack([rest["order"].to_numpy(), rest["row"].to_numpy()], axis=1),
                                axis=0, return_inverse=True)
        number, k = locate_repeats(rest["passage"].combine_chunks(), document, rest["start"].to_numpy(), window).T
        rows = np.concatenate([whole["row"].to_numpy(), rest["row"].to_numpy()[number]])
        low = np.concatenate([whole["start"].to_numpy(), rest["start"].to_numpy()[number] + k])
        high = np.concatenate([whole["start"].to_numpy() + whole["windows"].to_numpy(), low[len(whole):] + 1])
        order = np.lexsort((low, rows))
        rows, low, high = rows[order], low[order], high[order]
        apart = (rows[1:] != rows[:-1]) | (low[1:] > high[:-1])
        heads = np.flatnonzero(np.concatenate(([True], apart)))[: len(rows)]
        return pa.table({"row": rows[heads], "low": low[heads],
                         "high": np.maximum.reduceat(high, heads) + window - 1 if len(rows) else high})
    return (passages.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("shard")
            .applyInArrow(search, "row long, low long, high long"))


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Cut repeated passages out of ``text`` and add ``n_words``, the number of
    words before, and ``n_removed``. All other columns stay.

    A word goes if any ``window`` consecutive words around it also start
    earlier; this is judged on the texts as they came. White space after a
    removed word goes with it. Null texts stay null and have no words. Rows
    without doc_id come after all others. Rows with the same doc_id and text
    count as one document, so neither is a repeat of the other; different texts
    of one doc_id have a fixed order."""
    kept = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    rest = F.struct(*[c for c in kept if c != "text"])
    documents = documents.select("text", rest.alias("rest"), F.xxhash64("doc_id", "text").alias("_row"),
                                 F.coalesce("doc_id", F.lit(2**63 - 1)).alias("_order"))
    documents = documents.join(cut_lineage(_later_copies(documents)).hint("shuffle_hash"), "_row", "left")
    names = _names(documents.where("_copy is null"), window)
    recurring = names.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1")
    marks = cut_lineage(names.select("row", "name").join(recurring, "name").groupBy("row").agg(
        F.collect_set("name").alias("names"),
        F.collect_set(F.when(F.col("n") > FREQUENT_NAME, F.col("name"))).alias("frequent")))
    shards = 1 + (marks.agg(F.sum(F.size("names"))).first()[0] or 0) // SHARD_PASSAGES
    marked = documents.join(marks.withColumnRenamed("row", "_row").hint("shuffle_hash"), "_row", "left")
    repeated = _repeated_words(_passages(marked, window), shards, window)
    spans = repeated.groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("_spans"))

    def cut(batches):
        for batch in words.steps(batches):
            found = words.find_words(batch.column("text"))
            texts, removed = batch.column("text"), np.zeros(batch.num_rows, dtype=np.int64)
            counts = np.diff(found.first)
            spans = [[{"low": 0, "high": n}] if copy and n >= window else own for n, copy, own in zip(
                counts.tolist(), batch.column("_copy").to_pylist(), batch.column("_spans").to_pylist())]
            if any(spans):
                texts = texts.to_pylist()
                for k, own in enumerate(spans):
                    if own:
                        low, high = int(found.first[k]), int(found.first[k + 1])
                        stays = np.ones(high - low, dtype=bool)
                        for span in own:
                            stays[span["low"]:span["high"]] = False
                        removed[k] = len(stays) - stays.sum()
                        texts[k] = _without(texts[k].encode(), found, low, high, stays)
                texts = pa.array(texts, pa.string())
            yield pa.record_batch({"text": texts, "rest": batch.column("rest"), "n_words": pa.array(counts),
                                   "n_removed": pa.array(removed)})

    # Both joins take all columns of documents, so that Spark shuffles the texts once for the two.
    schema = StructType([*documents.select("text", "rest").schema, StructField("n_words", LongType()),
                         StructField("n_removed", LongType())])
    return (documents.join(spans.withColumnRenamed("row", "_row").hint("shuffle_hash"), "_row", "left")
            .mapInArrow(cut, schema)
            .select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in kept], "n_words", "n_removed"))


def _without(text: bytes, found: words.Words, low: int, high: int, stays: np.ndarray) -> str:
    """The text without some words and the white space after them."""
    if not stays.any():
        return ""
    base = int(found.starts[low]) - (len(text) - len(text.lstrip(b" \t\n\v\f\r")))
    starts = np.append(found.starts[low:high] - base, len(text))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], stays, [False])).astype(np.int8)))
    return b"".join(text[starts[a]:starts[b]] for a, b in edges.reshape(-1, 2)).decode()


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each stored document keeps, and a check sum of them,
    joined by single spaces."""
    cleaned = remove_repeats(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    spaces = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaces), 256).alias("kept_sha256"))
