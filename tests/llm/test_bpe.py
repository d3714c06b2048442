import os
import random

import pytest

from limbstat.llm import bpe
from tests.llm.corpora import SCHEMA, odd_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(PATH)


def hard_texts():
    """Made-up texts for all that decides where a text is cut and what joins."""
    draw = random.Random(3)
    letters = "aaabcdé ßЖ日本\n\t  　\x1c'’s19²½.!-_\U0001f600͸\U0003fc3b"
    yield from ["", " ", "a<|endoftext|> b  <|endoftext|>", "don't can't'll", "a" * 3000, "ab" * 900 + "é" * 500, "  x  \n\n y "]
    yield from ("".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(2000))
    yield "".join(draw.choice("etaoinshr") for _ in range(5000))


def test_ids_and_texts_equal_those_of_the_library(library):
    own = bpe.BytePairs(open(PATH, encoding="utf-8").read())
    for text in hard_texts():
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_documents_come_back_whole(spark, library):
    rows = odd_documents()
    documents = spark.createDataFrame([*rows, rows[0], (None, "no id", "x", 1, 0.5)], SCHEMA).repartition(3)
    found = bpe.decode_documents(bpe.encode_documents(documents, PATH), PATH).collect()
    texts = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in found)
    assert texts == sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in documents.collect())
    assert all(r["token_ids"] == library.encode(r["text"], add_special_tokens=False).ids for r in found)
    assert bpe.encode_documents(documents.limit(0), PATH).count() == 0


def test_ids_without_text(spark, library):
    asked = spark.createDataFrame([(1, None), (2, []), (3, [-1, 64, 10**6]), (4, [50256, 162]), (5, [64, None])],
                                  "doc_id long, token_ids array<int>")
    found = {r["doc_id"]: r["text"] for r in bpe.decode_documents(asked, PATH).collect()}
    assert found == {1: None, 2: "", 3: "a", 4: library.decode([50256, 162], skip_special_tokens=False), 5: "a"}
