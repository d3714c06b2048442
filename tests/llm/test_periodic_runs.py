import random

import numpy as np

from limbstat.llm import periodic_runs
from tests.llm.corpora import SCHEMA, odd_documents, words


def runs_of(found):
    """All runs, by trying every period."""
    runs, ids = {}, np.unique(found, return_inverse=True)[1] if found else np.zeros(0)
    for period in range(len(found) // 3, 0, -1):
        same = np.concatenate(([False], ids[:-period] == ids[period:], [False]))
        for start, end in np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).tolist():
            if end + period - start >= max(24, 3 * period):
                runs[start, end + period - start] = period
    return sorted((start, length, period) for (start, length), period in runs.items())


def repetitive_texts():
    """Made-up texts in which stretches of all sizes repeat, some within others."""
    draw = random.Random(11)
    fresh = lambda n: [draw.choice("abcdefgh") * draw.randrange(1, 4) for _ in range(n)]
    for period in [*range(1, 40), 63, 64, 65, 100, 127, 128, 129, 300]:
        yield fresh(draw.randrange(40)) + (fresh(period) * 9)[:period * 3 + draw.randrange(-1, 5 * period)] + fresh(3)
    for _ in range(30):
        inner = fresh(draw.randrange(1, 6)) * draw.randrange(3, 12)
        yield (inner + fresh(draw.randrange(4))) * draw.randrange(1, 6) + ["ab"] * draw.randrange(40)
    yield [draw.choice("ab") for _ in range(3000)]
    yield ["a"] * 700


def expected_row(text):
    found = words(text)
    runs, stays = runs_of(found), [True] * len(found)
    for start, length, period in runs:
        stays[start + period:start + length] = [False] * (length - period)
    return len(found), runs, " ".join(w for w, s in zip(found, stays) if s)


def test_runs_equal_those_of_every_period(spark):
    texts = [" \n".join(t) + " " for t in repetitive_texts()]
    rows = [*odd_documents(), *((100 + k, t, "x", 1, 0.5) for k, t in enumerate(texts)), odd_documents()[9],
            (None, "b " * 50, "x", 1, 0.5)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = periodic_runs.collapse_runs(documents).collect()
    as_row = lambda r: (r["n_words"], [tuple(run) for run in r["runs"]], r["text"])
    order = lambda pair: (pair[0] is None, pair[0] or 0)
    assert sorted(((r["doc_id"], as_row(r)) for r in found), key=order) == \
        sorted(((row[0], expected_row(row[1])) for row in rows), key=order)
    assert periodic_runs.collapse_runs(documents.limit(0)).count() == 0


def test_large_tiles_are_dealt_in_batches(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", 300)
    text = " ".join(map(str, [*range(50), *range(50), *range(50), *range(17)])) + " x" * 2000
    found = periodic_runs.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(run) for run in found["runs"]] == [(0, 167, 50), (167, 2000, 1)]
