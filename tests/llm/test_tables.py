import math
import os

import numpy as np
import pytest

from limbstat.llm import embedding_dedup, url_filter


def test_url_rules(spark):
    urls = ["https://a.Example.ORG/es/1?x", "http://example.org/en/12#t", "ftp://example.com/de/", "http://com/fr/x",
            "http://notorg/", "http://x.net/a.org/", None, "no address", "http://x.org", "http://x.org?/", "://org/"]
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    none = (None, "allow")
    assert [found[k] for k in range(len(urls))] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"), ("com/fr/", "allow"),
        none, none, none, none, none, none, ("org/", "allow")]


def test_globs_over_several_words_of_bits():
    import fnmatch
    import pyarrow as pa
    globs = ["*abc*", "a?c", "*x", "ab*cd*ef", "a" * 70 + "*b", "?*?"]
    texts = ["", "abc", "xxabcxx", "aXc", "x", "ab12cd3ef", "abcdef", "a" * 70 + "zzb", "a" * 69 + "b", "ab"]
    found = url_filter.match_globs(url_filter.compile_globs([g.encode() for g in globs]), pa.array(texts))
    assert found.tolist() == [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]
    with pytest.raises(ValueError):
        url_filter.compile_globs([b"*"])


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(30, 16))
    rows = [(k, (base[k % 30] + draw.normal(size=16) * 0.08).astype(np.float32).tolist(), k % 2) for k in range(300)]
    rows += [(300 + k, rows[0][1], 0) for k in range(20)]
    odd = [(400, None, 0), (401, [0.0] * 16, 0), (402, [math.nan] * 16, 0), (403, rows[0][1], None),
           (404, [None] + [1.0] * 15, 0), (405, [math.inf] * 16, 1), (406, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    ids = np.array([r[0] for r in rows])
    component = embedding_dedup._groups(len(rows), *np.nonzero(linked))
    expected = {int(i): (int(n), int(ids[c])) for i, n, c in zip(ids, linked.sum(1), component)}
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.embedding_groups(frame).collect()}
    assert {k: v for k, v in found.items() if k >= 400} == {row[0]: (0, row[0]) for row in odd}
    same = sum(found[k] == v for k, v in expected.items())
    assert same >= 0.9 * len(expected)
    assert embedding_dedup.embedding_groups(frame.limit(0)).count() == 0


def test_vectors_of_every_length_are_searched(spark):
    draw = np.random.default_rng(2)
    rows = []
    for size, count in ((8, 200), (3, 30), (1, 4), (12, 1)):
        base = draw.normal(size=(max(1, count // 4), size))
        rows += [(size, (base[k % len(base)] * (1 + k)).astype(np.float32).tolist()) for k in range(count)]
    frame = spark.createDataFrame([(k, v, 1) for k, (_, v) in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    unit = [np.array(v) / np.linalg.norm(v) for _, v in rows]
    expected = {k: sum(len(u) == len(w) and u @ w >= 0.93 for w in unit) - 1 for k, u in enumerate(unit)}
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.embedding_groups(frame).collect()}
    assert sum(found[k] == n for k, n in expected.items()) >= 0.98 * len(expected) and max(expected.values()) > 2
    assert all(found[k] == n for k, n in expected.items() if len(unit[k]) < 8)


def test_pairs_count_at_both_ends_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PROBES", 2)
    draw = np.random.default_rng(4)
    base = draw.normal(size=(2500, 6))
    vectors = np.concatenate([base, base[:1500] + draw.normal(size=(1500, 6)) * 0.2]).astype(np.float32)
    frame = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.97).sum(axis=1) - 1
    found = np.zeros(len(vectors), dtype=int)
    for row in embedding_dedup.embedding_groups(frame, 0.97).collect():
        found[row["vec_id"]] = row["n_links"]
    assert (found <= expected).all() and found.sum() % 2 == 0 and found.sum() >= 0.9 * expected.sum()


def test_pipeline_runs_on_stored_tables(spark, data_root):
    import corpus_pipeline
    folder = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0 < packed.select("doc_id").distinct().count() < documents
