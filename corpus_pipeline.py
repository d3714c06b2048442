"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of stored tables, and returns a DataFrame. Between stages the documents
are written to the shared checkpoint folder and read again, so a lost executor
costs at most a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.llm import decontamination, jaccard_join, language, packing, substring_dedup
from limbstat.session import scratch_path
from limbstat.tables import read_table

LEAST_CERTAINTY = 0.5


def _set_aside(docs: DataFrame) -> Column:
    """All columns but the text as one, so that no operator's own columns replace them."""
    return F.struct(*[c for c in docs.columns if c != "text"]).alias("row")


def _restored(docs: DataFrame, new: dict[str, Column]) -> list[Column]:
    """The columns of ``docs`` again, some with new values."""
    return [new[c].alias(c) if c in new else F.col(f"row.`{c}`").alias(c) for c in docs.columns]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised, and set ``lang`` to it.

    The model learns from the languages that the documents state. Documents
    without letters (null texts too), or as likely in another language, go. Other
    columns stay as they are, whatever their names."""
    model = language.learn_languages(docs)
    found = language.predict_languages(docs.select("text", _set_aside(docs)), model)
    return (found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY))
            .select(*_restored(docs, {"text": F.col("text"), "lang": F.col("lang_pred")})))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar ones.

    Rows that share a doc_id stay or go together; rows without one stay."""
    others = (jaccard_join.jaccard_components(docs).where("doc_id <> component_id")
              .select("doc_id").distinct())
    return docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents, and documents of which nothing is left.

    Documents without words go. Rows that share doc_id and text count as one document
    and stay together. ``n_chars`` follows the text; other columns stay as they are."""
    cleaned = substring_dedup.remove_repeats(docs.select("doc_id", "text", _set_aside(docs)))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cleaned.where("n_removed < n_words").select(*_restored(docs, new))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items.

    Each row is judged by its own text, so rows without doc_id, or with a repeated
    one, stay or go on their own."""
    own = F.xxhash64("doc_id", "text")
    judged = docs.select(own.alias("doc_id"), "text")
    leaks = decontamination.find_leaks(judged, read_table(spark, sf_dir, "benchmark")).select(
        F.col("doc_id").alias("leak")).distinct().hint("shuffle_hash")
    return docs.join(leaks, own == leaks["leak"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and place them in training sequences.

    A null text is packed as its end mark alone, and repeated rows are packed each."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
