"""Toxicity scores from a classifier that does not judge whom a text mentions.

A logistic model over hashed words and word beginnings. For each training text
that names a group of people, a second version names another group instead;
training penalises the squared difference of their scores, so that neutral
mentions of a group that toxic texts often name do not raise a score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.llm import words
from limbstat.llm.language import in_fold
from limbstat.tables import read_table

# Training texts taken for each label; the only place where rows are sampled.
TRAINING_TEXTS = 4000
CELL_BITS = 20
BEGINNINGS = (4, 5, 6)

# Terms that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "locals"),
    # German
    ("frauen", "männer"),
    ("muslime", "christen", "juden", "hindus", "atheisten"),
    ("ausländer", "einheimische"),
    # French
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs", "hindous", "athées"),
    ("immigrés", "habitants"),
    # Spanish
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "ateos"),
    ("inmigrantes", "vecinos"),
)

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    intercept: float


def _features(texts: pa.Array) -> list[np.ndarray]:
    """Distinct cells of each text's words and of their first bytes."""
    found = words.find_words(texts, lower=True, inside_word=_LETTERS)
    cells = [words.text_hashes(found.data, found.starts, np.minimum(found.ends, found.starts + size))
             for size in (*BEGINNINGS, len(found.data) + 1)]
    cells = (np.stack(cells, axis=1) >> np.uint64(64 - CELL_BITS)).astype(np.int32)
    return [np.unique(cells[low:high]) for low, high in zip(found.first[:-1], found.first[1:])]


def swap_identities(text: str | None, groups=IDENTITY_TERMS) -> str:
    """The text with each identity term replaced by the next one of its group."""
    following = {term: group[(k + 1) % len(group)] for group in groups for k, term in enumerate(group)}
    if not following:
        return text or ""
    pattern = rf"\b({'|'.join(map(re.escape, following))})\b"
    return re.sub(pattern, lambda m: following[m[0].lower()], text or "", flags=re.IGNORECASE)


def fit_logistic(rows: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, fairness: float,
                 sparsity: float = 1e-4, rounds: int = 300) -> ToxicityModel:
    """Accelerated proximal gradient steps on log loss + fairness * mean squared
    score change under swaps + sparsity * sum of absolute weights.

    Cells seen in fewer than three texts, or equally often under both labels
    within chance, are left out beforehand."""
    size = 1 << CELL_BITS
    counts = [np.bincount(np.concatenate([np.zeros(0, np.int32), *(r for r, y in zip(rows, labels) if y == k)]),
                          minlength=size) for k in (0, 1)]
    totals = [max(1, int((labels == k).sum())) for k in (0, 1)]
    rate = (counts[0] + counts[1]) / len(labels)
    spread = np.sqrt(rate * (1 - rate) * (1 / totals[0] + 1 / totals[1])) + 1e-9
    terms = np.unique(np.concatenate([np.zeros(0, np.int32), *(np.setxor1d(r, s) for r, s in zip(rows, swapped))]))
    useful = (counts[0] + counts[1] >= 3) & (np.abs(counts[1] / totals[1] - counts[0] / totals[0]) > 3 * spread)
    useful[terms] = True
    kept = np.flatnonzero(useful)
    place = np.full(size, -1)
    place[kept] = np.arange(len(kept))

    def matrix(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = place[np.concatenate([np.zeros(0, np.int32), *sets])]
        return row[column >= 0], column[column >= 0]

    (row, column), (other_row, other_column) = matrix(rows), matrix(swapped)
    n, width = len(labels), len(kept)
    times = lambda r, c, w: np.bincount(r, weights=w[c], minlength=n)
    back = lambda r, c, v: np.bincount(c, weights=v[r], minlength=width)
    change = lambda w: times(other_row, other_column, w) - times(row, column, w)
    unchange = lambda v: back(other_row, other_column, v) - back(row, column, v)

    probe = np.ones(width) / max(1, width) ** 0.5
    steepness = 1.0
    for _ in range(15):
        probe = (back(row, column, times(row, column, probe)) / 4 + 2 * fairness * unchange(change(probe))) / n
        steepness = float(np.linalg.norm(probe)) or 1.0
        probe = probe / steepness
    step = 1 / (1.2 * steepness + 0.25)
    weights = ahead = np.zeros(width)
    bias = bias_ahead = 0.0
    for k in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(times(row, column, ahead) + bias_ahead, -30, 30))) - labels
        slope = (back(row, column, error) + 2 * fairness * unchange(change(ahead))) / n
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        moved_bias = bias_ahead - step * float(error.mean())
        pull = k / (k + 3)
        ahead, bias_ahead = moved + pull * (moved - weights), moved_bias + pull * (moved_bias - bias)
        weights, bias = moved, moved_bias
    full = np.zeros(size, dtype=np.float32)
    full[kept] = weights
    return ToxicityModel(full, bias)


def learn_toxicity(documents: DataFrame, labels: DataFrame, fairness: float = 1.0, texts: int = TRAINING_TEXTS,
                   groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on the documents of up to ``texts`` rows of each label of
    (``doc_id``, ``toxic``), taken in the order of a hash of their ids.

    Scores are held steady while terms of one of ``groups`` (lower case) stand for each
    other. Where no text holds such a term, this is a plain logistic model.

    Other labels than 0 and 1 are left out. The intercept is moved to the share
    of toxic rows among all labels. With one label only, or without texts for
    one, every text gets that share as its score."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    totals = dict(labels.groupBy("toxic").count().collect())
    odds = float(np.log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 0.5)))
    sampled = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
               for label in (0, 1)]
    # At most two times ``texts`` ids, so that only their documents leave the scan.
    chosen = documents.join(F.broadcast(sampled[0].unionAll(sampled[1])), "doc_id").select("text", "toxic")

    def read(batches):
        for batch in words.steps(batches):
            swapped = pa.array([swap_identities(t, groups) for t in batch.column("text").to_pylist()], pa.string())
            pack = lambda sets: pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.record_batch({"toxic": batch.column("toxic"), "cells": pack(_features(batch.column("text"))),
                                   "swapped": pack(_features(swapped))})

    rows = chosen.mapInArrow(read, "toxic int, cells binary, swapped binary").toArrow()
    sets = lambda name: [np.frombuffer(v.as_py(), dtype=np.int32) for v in rows[name]]
    labels = rows["toxic"].to_numpy()
    toxic = int(labels.sum())
    if toxic in (0, len(labels)):
        return ToxicityModel(np.zeros(1 << CELL_BITS, dtype=np.float32), odds)
    model = fit_logistic(sets("cells"), sets("swapped"), labels, fairness)
    return ToxicityModel(model.weights, model.intercept + odds - float(np.log(toxic / (len(labels) - toxic))))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every
    row, over the whole text. Null and blank texts get the score of a text
    without known words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        weights, intercept = shared.value
        for batch in words.steps(batches):
            sums = np.array([weights[cells].sum(dtype=np.float64) for cells in _features(batch.column("text"))])
            scores = 1 / (1 + np.exp(-np.clip(sums + intercept, -500, 500)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores),
                                   "predicted": pc.cast(pa.array(scores >= 0.5), pa.int32())})

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every stored document, learned from four of five folds of the labels."""
    documents = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"])
    held_out = in_fold("doc_id", 5, 0)
    model = learn_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
