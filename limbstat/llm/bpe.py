"""Encoding texts as byte-pair tokens and decoding tokens as text.

A text is cut into short words; each word starts as single bytes and joins the
neighbouring pair of lowest rank until no pair has a rank. A short word keeps
its parts and the ranks of neighbouring parts in two plain lists, which one scan
for the minimum beats any queue at. Each process encodes a distinct word once.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.llm import words
from limbstat.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# Bytes of the longest word whose minimum is found by scanning.
SCANNED_BYTES = 400
# Words whose ids a Python worker remembers before it starts anew, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_LETTERS = 200_000, 48

# How byte-level tokenizers cut text. The class of white space is spelled out, as
# the regex module's own one has four control characters more.
SPACE = r"\t-\r \x85\p{Z}"
WORD = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
        rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def newer_letters() -> list[str]:
    """Letters and numbers that the regex module knows but the tokenizers library,
    which is at an earlier version of Unicode, takes for neither."""
    from tokenizers.pre_tokenizers import ByteLevel
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return [c for c in regex.findall(r"[\p{L}\p{N}]", everything)
            if unicodedata.category(c) == "Cn" and len(split(f"a{c}1")) == 3]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: the byte's own
    character where that prints, else the next free one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = itertools.count(256)
    return [chr(b if b in prints else next(free)) for b in range(256)]


class WordIds(dict):
    """Ids of words met so far; a new word is encoded when it is asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> list[int]:
        found = self.encode(word.encode())
        if len(word) <= REMEMBERED_LETTERS:
            self[word] = found
        return found


class BytePairs:
    """A byte-level tokenizer from the JSON text of its definition."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model, split = tokenizer["model"], tokenizer["pre_tokenizer"]
        marks = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        if (model["type"] != "BPE" or tokenizer["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in tokenizer["added_tokens"])):
            raise ValueError("not a plain byte-level BPE tokenizer")
        letters = byte_letters()
        vocabulary = model["vocab"]
        self.byte_ids = [vocabulary[letter] for letter in letters]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        # Left and right id -> rank and the id of both together.
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.never = len(self.merges)
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        pieces = [b""] * (1 + max(*vocabulary.values(), *marks.values()))
        for token, number in vocabulary.items():
            pieces[number] = bytes(map(byte_of.__getitem__, token))
        for token, number in marks.items():
            pieces[number] = token.encode()
        self.pieces = pa.array([*pieces, b""], pa.large_binary())
        self.marks = marks
        longest_first = sorted(map(regex.escape, marks), key=len, reverse=True)
        self.mark = regex.compile(f"({'|'.join(longest_first)})") if marks else None
        self.word = regex.compile(WORD)
        newer = newer_letters()
        # One look for any character from the first of them on spares most texts the longer search.
        self.late = re.compile(f"[{newer[0] if newer else chr(0x10FFFF)}-\U0010ffff]")
        self.newer = {ord(c): "\uffff" for c in newer}
        self.known = WordIds(self.encode_word)

    def _rank(self, left: int, right: int) -> int:
        found = self.merges.get((left, right))
        return found[0] if found else self.never

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word. Of equal ranks the leftmost pair joins first."""
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > SCANNED_BYTES:
            return self._encode_long(parts)
        ranks = list(map(self._rank, parts, parts[1:]))
        while ranks:
            lowest = min(ranks)
            if lowest == self.never:
                break
            k = ranks.index(lowest)
            parts[k] = self.merges[parts[k], parts[k + 1]][1]
            del parts[k + 1], ranks[k]
            if k:
                ranks[k - 1] = self._rank(parts[k - 1], parts[k])
            if k < len(ranks):
                ranks[k] = self._rank(parts[k], parts[k + 1])
        return parts

    def _encode_long(self, parts: list[int]) -> list[int]:
        """As :meth:`encode_word` with a queue of pairs, for words too long to scan over and over."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(rank, k) for k, rank in enumerate(map(self._rank, parts, parts[1:])) if rank < self.never]
        heapq.heapify(queue)
        while queue:
            rank, k = heapq.heappop(queue)
            right = after[k]
            if parts[k] < 0 or right == len(parts) or self._rank(parts[k], parts[right]) != rank:
                continue
            parts[k], parts[right] = self.merges[parts[k], parts[right]][1], -1
            after[k] = after[right]
            if after[k] < len(parts):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < len(parts):
                    rank = self._rank(parts[left], parts[after[left]])
                    if rank < self.never:
                        heapq.heappush(queue, (rank, left))
        return [p for p in parts if p >= 0]

    def split(self, text: str) -> list[str]:
        """The short words of a text, which together are the text."""
        plain = text.translate(self.newer) if not text.isascii() and self.late.search(text) else text
        if plain == text:
            return self.word.findall(text)
        return [text[m.start():m.end()] for m in self.word.finditer(plain)]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; a special token's own text becomes that token."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        found: list[np.ndarray] = []
        for part in self.mark.split(text) if self.mark else [text]:
            ids = [self.marks[part]] if part in self.marks else \
                itertools.chain.from_iterable(map(self.known.__getitem__, self.split(part)))
            found.append(np.fromiter(ids, dtype=np.int32))
        return found[0] if len(found) == 1 else np.concatenate(found)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Texts of rows of ids; unknown ids add nothing."""
        flat = pa.compute.fill_null(ids.flatten(), -1).to_numpy()
        flat = np.where((flat >= 0) & (flat < len(self.pieces)), flat, len(self.pieces) - 1)
        data, borders = words.text_buffer(self.pieces.take(pa.array(flat)))
        data = data.tobytes()
        ends = borders[np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(ids), 0).to_numpy())].tolist()
        return [data[low:high].decode("utf-8", "replace") if known else None
                for low, high, known in zip([0, *ends], ends, ids.is_valid().to_pylist())]


_tokenizers: dict[str, BytePairs] = {}


def byte_pairs(definition: str) -> BytePairs:
    """This process's tokenizer, whose memory of words serves all its tasks."""
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = BytePairs(definition)
    return _tokenizers[definition]


def _definition(spark: SparkSession, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of each row, from its whole ``text``.

    A null text is empty and has no ids. Rows stay apart even if they repeat.
    Other columns are not read, whatever their names."""
    definition = _definition(documents.sparkSession, tokenizer_path)

    def encode(batches):
        tokenizer = byte_pairs(definition.value)
        for batch in words.steps(batches):
            ids = [tokenizer.encode(text or "") for text in batch.column("text").to_pylist()]
            borders = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "token_ids": pa.ListArray.from_arrays(borders, np.concatenate(ids))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and the ``text`` that these ids stand for.

    Special tokens give their own text, ids that the tokenizer lacks give none, and
    a row without ids (null) has a null text."""
    definition = _definition(encoded.sparkSession, tokenizer_path)

    def decode(batches):
        tokenizer = byte_pairs(definition.value)
        for batch in batches:
            ids = batch.column("token_ids")
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "token_ids": ids,
                                   "text": pa.array(tokenizer.decode(ids), pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, token_ids array<int>, text string")


def document_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and check sum of each stored document's tokens, and a check sum of
    the text decoded from them. TOKENIZER_DIR names the tokenizer's folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    decoded = decode_documents(encode_documents(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), path), path)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
