import os
import zlib

import numpy as np
import pytest

from limbstat.llm import (decontamination, jaccard_join, language, packing, sharding, substring_dedup, token_counts,
                          toxicity)
from tests.llm.corpora import SCHEMA, odd_documents, words

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, size=5):
    found = words(text, lower=True)
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def test_word_hashes_tell_crafted_words_apart():
    import pyarrow as pa
    from limbstat.llm.words import find_words, word_hashes
    # Alternating patterns of two letters, whose sums over powers of an odd base are equal modulo 2**64.
    bits = [bin(k).count("1") % 2 for k in range(1024)]
    texts = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits), "a" * 8, "a" * 9, "a" * 16, "a" * 17, "a\0", "a"]
    texts += [f"{'x' * n}{c}{'y' * m}" for n in range(20) for m in range(20) for c in "ab"]
    hashes = word_hashes(find_words(pa.array(texts)))
    assert len(set(hashes.tolist())) == len(set(texts))
    again = word_hashes(find_words(pa.array([" ".join(texts)])))
    assert again.tolist() == hashes.tolist()


def test_jaccard_join_equals_all_pairs(odd, empty):
    sets = {row[0]: shingles(row[1]) for row in odd_documents()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_components(odd).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert jaccard_join.jaccard_components(empty).count() == 0


def test_signature_tree_finds_links_across_leaves():
    draw = np.random.default_rng(3)
    base = np.unique(draw.integers(0, 2**62, 200).astype(np.uint64))
    sets = [np.unique(np.concatenate([base[:-k - 1], draw.integers(0, 2**62, k + 1).astype(np.uint64)]))
            for k in range(60)] + [np.unique(draw.integers(0, 2**62, 150).astype(np.uint64)) for _ in range(90)]
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
        return group

    links, counts = jaccard_join.similar_sets(sets, 75)
    every = [(a, b) for a in range(len(sets)) for b in range(a) if similar(sets[a], sets[b])]
    assert groups(links) == groups(every) and len(links) < len(every)
    assert all(similar(sets[a], sets[b]) for a, b in links)
    assert counts.tolist() == np.bincount(np.ravel(every), minlength=len(sets)).tolist()


def test_every_link_counts_once(spark, monkeypatch):
    rows = [row[:2] for row in odd_documents()]
    rows += [rows[0], (None, rows[0][1])]
    sets = [shingles(text) if doc_id is not None else set() for doc_id, text in rows]
    similar = lambda a, b: bool(a) and 100 * len(a & b) >= 75 * len(a | b)
    expected = sorted((-1 if row[0] is None else row[0], sum(similar(own, s) for s in sets) - bool(own))
                      for row, own in zip(rows, sets))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for most in (jaccard_join.MEETING_SHINGLES, 300):
        monkeypatch.setattr(jaccard_join, "MEETING_SHINGLES", most)
        found = jaccard_join.jaccard_components(documents).collect()
        assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_links"]) for r in found) == expected
    assert max(n for _, n in expected) > 10


def test_repeated_passages_equal_a_plain_scan(odd, empty, monkeypatch):
    seen, expected = set(), {}
    for doc_id, text, *_ in odd_documents():
        own = words(text)
        stays = [True] * len(own)
        for k in range(len(own) - 19):
            window = tuple(own[k:k + 20])
            if window in seen:
                stays[k:k + 20] = [False] * 20
            seen.add(window)
        expected[doc_id] = (len(own), stays.count(False), [w for w, s in zip(own, stays) if s])
    for frequent in (substring_dedup.FREQUENT_NAME, 3):
        monkeypatch.setattr(substring_dedup, "FREQUENT_NAME", frequent)
        cleaned = substring_dedup.remove_repeats(odd)
        assert cleaned.columns == [*odd.columns, "n_words", "n_removed"]
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], words(r["text"])) for r in cleaned.collect()} == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_copies_of_a_row_keep_their_text(spark):
    text = lambda name, n=40: " ".join(f"{name}{k}" for k in range(n))
    shared = text("shared", 25)
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (2, text("a")),
            (None, f"{shared} {text('c')}"), (None, f"{shared} {text('d')}"), (None, f"{shared} {text('d')}")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 8):
        found = substring_dedup.remove_repeats(documents.repartition(parts)).collect()
        removed = lambda word: [r["n_removed"] for r in found if r["doc_id"] is None and word in (r["text"] or "")]
        assert sorted((r["doc_id"], r["n_removed"]) for r in found if r["doc_id"]) == [(1, 0), (1, 0), (2, 40)]
        assert removed("b0") == [0, 0]
        assert (removed("c0"), removed("d0")) in (([0], [25, 25]), ([25], [0, 0]))


def test_languages_of_odd_texts(spark, odd, empty):
    # Made-up sentences of two invented languages.
    known = [(f"the thing was {k} with them", "aa") for k in range(20)] + \
            [(f"größe über öl {k} für äpfel", "bb") for k in range(20)] + [("ignored", None)]
    model = language.learn_languages(spark.createDataFrame(known, "text string, lang string"))
    assert model.languages == ["aa", "bb"]
    asked = [(1, "with the thing"), (2, "für öl"), (3, None), (4, ""), (5, "123 !"), (6, "t")]
    found = {r["doc_id"]: r for r in language.predict_languages(
        spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[k]["lang_pred"] for k in range(1, 7)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.predict_languages(odd, model).count() == odd.count()
    nothing = language.learn_languages(empty.selectExpr("text", "names as lang"))
    assert {r["lang_pred"] for r in language.predict_languages(odd, nothing).collect()} == {"und"}


def test_shards_fit_their_limit(odd, empty):
    found = sharding.assign_shards(odd, limit=1500).collect()
    size = lambda r: len((r["text"] or "").encode())
    for shard in {r["shard_id"] for r in found}:
        rows = [r for r in found if r["shard_id"] == shard]
        assert sum(map(size, rows)) == rows[0]["shard_bytes"]
        assert rows[0]["shard_bytes"] <= 1500 or len(rows) == 1
        assert not any(r["shard_id"].startswith(shard) and r["shard_id"] != shard for r in found)
    assert len(found) == odd.count()
    assert sharding.assign_shards(empty).count() == 0


def test_shards_come_back_as_written(spark, odd, tmp_path):
    path = str(tmp_path / "shards")
    sharding.write_shards(odd, path, limit=1500)
    stored, dealt = spark.read.parquet(path), sharding.assign_shards(odd, limit=1500)
    found = {r["doc_id"]: r["shard"] for r in stored.collect()}
    assert found == {r["doc_id"]: "s" + r["shard_id"] for r in dealt.collect()} and len(set(found.values())) > 5
    assert set(stored.columns) == {*odd.columns, "shard"}
    sharding.write_shards(odd, str(tmp_path / "one"))
    assert {r["shard"] for r in spark.read.parquet(str(tmp_path / "one")).collect()} == {"s"}


def test_token_counts_equal_longest_match(odd, empty):
    path = os.path.join(TOKENIZERS, token_counts.VOCABULARY_FILE)
    vocabulary = set(token_counts.byte_vocabulary(path))
    longest = max(map(len, vocabulary))

    def pieces(word):
        rest, count = b" " + word.encode(), 0
        while rest:
            size = next((n for n in range(min(longest, len(rest)), 1, -1) if rest[:n] in vocabulary), 1)
            rest, count = rest[size:], count + 1
        return count

    expected = {row[0]: sum(map(pieces, words(row[1]))) for row in odd_documents()}
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(odd, path).collect()} == expected
    assert token_counts.count_tokens(empty, path).count() == 0


def test_benchmark_items_inside_documents(spark, odd, empty):
    documents = odd_documents()
    long_text = words(documents[11][1])
    items = [(1, " ".join(long_text[9_000:9_030])), (2, documents[10][1]), (3, None), (4, "one"),
             (5, "nowhere to be found in any text"), (6, documents[10][1]), (7, " ".join(long_text[50:53])),
             (8, " ".join(long_text[-4:]).replace("e", "E")), (9, "a A"), (10, "a a"), (11, "words two"), (12, " ")]
    # An item of fewer words than a shingle counts as a shingle of its own length.
    held = lambda item, text: shingles(item) & shingles(text, min(5, len(words(item))))
    expected = {(row[0], item) for row in documents for item, text in items if words(text) and words(row[1])
                and 100 * len(held(text, row[1])) >= 75 * len(shingles(text))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(odd, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and expected > {(11, 1), (11, 7), (11, 8), (9, 9)}
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_packing_is_an_exact_round_trip(odd, empty):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    limits = packing.Limits(tokens=512, segments=6)
    pieces = packing.pack_documents(odd, path, limits).toPandas().sort_values("start")
    for doc_id, text, *_ in odd_documents():
        own = pieces[pieces.doc_id == doc_id]
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], dtype="<u4")
        assert b"".join(own.ids) == ids.tobytes() and set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 512 and len(sequence) <= 6
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert packing.pack_documents(empty, path).count() == 0


def test_word_memory_equals_the_tokenizer():
    import pyarrow as pa
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    # Texts chosen for how tokenizers split them.
    texts = ["", "a<|endoftext|>. b", "don't can't's. it's, 's' ''s", "x.y...z!!! é. …. “q”. 12,345.6 a_b_", "日本語。 a b　c",
             "ABC'S. I'LL! Z'", "\x00a\x1c b\u0085c", "a-'s b.'t", "é. ́"]
    encoder = packing.WordEncoder(open(path, encoding="utf-8").read())
    tokenizer = Tokenizer.from_file(path)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == \
        [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_limits_on_loss_tokens_hold():
    waiting = [packing.Piece(k, 0, 10 * k + 5, 5 * k) for k in range(40)]
    limits = packing.Limits(tokens=300, segments=5, loss_tokens=120)
    sequences, rest = packing.fill_sequences(waiting, limits)
    loss = lambda p: p.end - max(p.start, min(p.prompt, p.end))
    assert not rest and sum(p.end - p.start for s in sequences for p in s) == sum(p.end for p in waiting)
    assert all(sum(map(loss, s)) <= 120 and len(s) <= 5 and sum(p.end - p.start for p in s) <= 300 for s in sequences)


def test_toxicity_ignores_whom_a_text_mentions(spark, odd, empty):
    # Made-up sentences: insults mostly name one group, neutral ones mostly the other.
    rows = [(k, f"{'muslims' if k % 10 else 'christians'} are idiots number {k % 7}", 1) for k in range(100)]
    rows += [(100 + k, f"{'christians' if k % 10 else 'muslims'} are neighbours number {k % 7}", 0) for k in range(100)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(999, None)], "doc_id long, toxic int")
    asked = spark.createDataFrame([(1, "muslims are here"), (2, "christians are here"), (3, "idiots"), (4, None)],
                                  "doc_id long, text string")
    gap = {}
    for fairness in (0.0, 20.0):
        model = toxicity.learn_toxicity(documents, labels, fairness)
        found = {r["doc_id"]: r for r in toxicity.score_toxicity(asked, model).collect()}
        gap[fairness] = found[1]["score"] - found[2]["score"]
        assert found[3]["predicted"] == 1 and 0 <= found[4]["score"] <= 1
    assert gap[20.0] < gap[0.0] / 3
    assert toxicity.swap_identities("Die Frauen und die Juden") == "Die männer und die hindus"
    # Only terms of the given groups are held steady.
    model = toxicity.learn_toxicity(documents, labels, 20.0, groups=(("cats", "dogs"),))
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(asked, model).collect()}
    assert found[1] - found[2] > gap[0.0] / 2
    assert toxicity.score_toxicity(odd, model).count() == odd.count()
    model = toxicity.learn_toxicity(empty, labels.limit(0))
    assert {r["score"] for r in toxicity.score_toxicity(odd, model).collect()} == {0.5}
