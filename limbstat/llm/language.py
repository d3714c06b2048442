"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from limbstat.llm import words
from limbstat.tables import read_table

CELL_BITS = 16
SIZES = (1, 2, 3)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Log probabilities, one row for each n-gram cell and one column for each language."""

    languages: list[str]
    cells: np.ndarray
    priors: np.ndarray


def _ngram_cells(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash cells of all character n-grams (A-Z lower-cased) and their row
    numbers, one size after the other.

    Characters are read from the UTF-8 bytes: the bytes of one are folded into
    one number. N-grams across the border of two rows are left out."""
    data, borders = words.text_buffer(texts)
    data = words.lower_bytes(data).astype(np.uint32)
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[heads]
    widths = np.diff(np.append(heads, len(data)))
    for k in (1, 2, 3):
        longer = np.flatnonzero(widths > k)
        codes[longer] = codes[longer] * np.uint32(257) + data[heads[longer] + k]
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(heads, borders)))
    value = np.zeros(len(codes), dtype=np.uint32)
    for size in SIZES:
        if len(codes) < size:
            break
        value = value[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1:]
        spread = (value + np.uint32(size)) * np.uint32(0x9E3779B1)
        inside = row[size - 1:] == row[: len(codes) - size + 1]
        yield (spread >> np.uint32(32 - CELL_BITS))[inside], row[size - 1:][inside]


def learn_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of all rows of (``text``, ``lang``); null languages are left out.

    Tasks add up counts in a fixed number of cells for each language, so the
    driver receives a table whose size depends on the number of languages only."""
    def count(batches):
        sums: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in words.steps(batches):
            names = batch.column("lang").dictionary_encode()
            code = names.indices.to_numpy(zero_copy_only=False)
            size = 1 << CELL_BITS
            found = sum(np.bincount(code[row].astype(np.int64) * size + cells, minlength=len(names.dictionary) * size)
                        for cells, row in _ngram_cells(batch.column("text")))
            found = found if np.ndim(found) else np.zeros(len(names.dictionary) * size, dtype=np.int64)
            for i, name in enumerate(names.dictionary.to_pylist()):
                sums[name] = sums.get(name, 0) + found[i * size: (i + 1) * size]
                rows[name] = rows.get(name, 0) + int((code == i).sum())
        for name, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([name] * (len(used) + 1)),
                                   "cell": pa.array(np.append(used, -1).astype(np.int32)),
                                   "n": pa.array(np.append(counts[used], rows[name]).astype(np.int64))})

    table = (labelled.select("text", "lang").where("lang is not null")
             .mapInArrow(count, "lang string, cell int, n long")
             .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    column = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    cell, n = table["cell"].to_numpy(), table["n"].to_numpy().astype(float)
    counts, documents = np.full((1 << CELL_BITS, len(languages)), smoothing), np.ones(len(languages))
    counts[cell[cell >= 0], column[cell >= 0]] += n[cell >= 0]
    documents[column[cell < 0]] = n[cell < 0]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32),
                         np.log(documents / documents.sum()) if languages else documents)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its posterior probability, to all rows.

    A null text, one without a letter, or a model without languages gives
    ``und`` with score 0. Columns of those names are replaced."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    documents = documents.drop("lang_pred", "score")

    def predict(batches):
        languages, logs, priors = shared.value
        for batch in words.steps(batches):
            texts = batch.column("text")
            total = np.tile(priors if languages else np.zeros(1), (len(texts), 1))
            for cells, row in _ngram_cells(texts):
                for k in range(len(languages)):
                    total[:, k] += np.bincount(row, weights=logs[cells, k], minlength=len(texts))
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = known & bool(languages)
            names = np.array([*languages, UNKNOWN], dtype=object)[np.where(known, best, len(languages))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*documents.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return documents.mapInArrow(predict, schema)


def in_fold(column: str, folds: int, fold: int):
    """Whether a row belongs to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every stored document, learned from three of four folds."""
    documents = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    held_out = in_fold("doc_id", 4, 2)
    model = learn_languages(documents.where(~held_out))
    return (predict_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
