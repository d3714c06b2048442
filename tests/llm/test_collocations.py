import random
import re
from collections import Counter

from limbstat.llm import collocations


def plain_collocations(rows, least, most):
    """All phrases of every language, counted one by one."""
    found = []
    lower = lambda text: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for lang in {r[1] or "und" for r in rows}:
        counts, n = Counter(), 0
        for text, own, *_ in rows:
            if (own or "und") == lang:
                for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
                    piece = re.findall(r"[^ \t]+", piece)
                    n += len(piece)
                    counts.update(tuple(piece[i:i + k]) for k in range(1, 5) for i in range(len(piece) - k + 1))
        named = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for phrase, a in named.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    inside[phrase[i:i + k]] = max(inside[phrase[i:i + k]], a)
        scored = []
        for phrase, a in named.items():
            if 100 * inside[phrase] < 80 * a:
                cuts = [(2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


def made_up_rows():
    draw = random.Random(2)
    vocabulary = ["the", "The", "of", "a", "é", "ß", "New", "york", "x-y", "日本", "(b)", *map(str, range(40))]
    rows = []
    for k in range(300):
        text = ""
        for _ in range(draw.randrange(60)):
            text += draw.choice(["the", "the", "new york", "of the", *vocabulary]) + draw.choice([" ", "  ", "\t", " ", ", ", ".\n", "\r"])
        rows.append((text, draw.choice(["en", "en", "de", None]), k % 7))
    return rows + [("the of " * 2000, "en", 1), (None, "en", 1), ("", "fr", 1), ("a", None, None), rows[0], rows[0]]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, "text string, lang string, n int").repartition(5)
    as_rows = lambda df: sorted(map(tuple, df.collect()))
    # Small shards make some words common, so that their phrases are spread over shards.
    for shard, held in ((collocations.SHARD_POINTERS, collocations.HELD_POINTERS), (400, 400)):
        monkeypatch.setattr(collocations, "SHARD_POINTERS", shard)
        monkeypatch.setattr(collocations, "HELD_POINTERS", held)
        for least, most in ((30, 2000), (3, 25)):
            found = as_rows(collocations.mine_collocations(documents, least, most))
            assert found == plain_collocations(rows, least, most) and found
    assert collocations.mine_collocations(documents.limit(0)).count() == 0
