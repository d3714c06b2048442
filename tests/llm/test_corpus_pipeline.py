"""Each stage of the corpus pipeline on documents with odd rows and clashing columns."""

import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "score", "n_words", "lang_pred", "row", "leak"]
PASSAGE = " ".join(f"passage{k}" for k in range(60))
ITEM = " ".join(f"item{k}" for k in range(20))


def made_up(spark):
    text = lambda name: " ".join(f"{name}{k} the word" for k in range(30))
    texts = [(1, text("a")), (2, text("a") + " end"), (3, f"{text('b')} {PASSAGE}"), (4, f"{text('c')} {PASSAGE}"),
             (5, f"{text('d')} {ITEM}"), (None, f"{text('e')} {ITEM}"), (None, text("f")), (6, None), (7, ""), (8, "12 34"),
             (9, text("g")), (9, text("g"))]
    return spark.createDataFrame([(k, t, "en", "s", len(t or ""), 7.5, -1, "mine", "r", 3) for k, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long, score double, "
                                 "n_words int, lang_pred string, row string, leak int")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


KEPT = {
    "language identification": [-1, -1, 1, 2, 3, 4, 5, 9, 9],
    "near-duplicate documents": [-1, -1, 1, 3, 4, 5, 6, 7, 8, 9, 9],
    "repeated passages": [-1, -1, 1, 2, 3, 4, 5, 8, 9, 9],
    "benchmark decontamination": [-1, 1, 2, 3, 4, 6, 7, 8, 9, 9],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filtering_stage(spark, folder, name, stage):
    docs = made_up(spark)
    found = stage(spark, docs, folder)
    assert found.columns == COLUMNS
    rows = found.collect()
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in rows) == KEPT[name]
    assert all((r["score"], r["n_words"], r["lang_pred"], r["row"], r["leak"]) == (7.5, -1, "mine", "r", 3) for r in rows)
    assert all(r["n_chars"] == len(r["text"] or "") for r in rows)
    if name == "repeated passages":
        assert [PASSAGE in r["text"] for r in sorted(rows, key=lambda r: r["doc_id"] or 0) if r["doc_id"] in (3, 4)] == [True, False]
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_packing_stage(spark, folder):
    name, stage = corpus_pipeline.STAGES[-1]
    docs = made_up(spark)
    pieces = stage(spark, docs, folder).collect()
    assert len(pieces) == docs.count() and all(p["length"] == p["doc_tokens"] for p in pieces)
    assert {p["doc_id"]: p["length"] for p in pieces}[6] == 1
    assert stage(spark, docs.limit(0), folder).count() == 0
