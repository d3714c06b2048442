"""Packing documents into training sequences of fixed length.

Texts are tokenized once, with each distinct word encoded once, and placed by
vector bin packing: sequences have limits on tokens, on segments and on tokens
that bear loss. The open sequence takes the example whose needs have the
largest dot product with the room that is left.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.llm import words
from limbstat.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Words whose ids a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
# Examples that wait for a place, and how many stay for the next ones.
WAITING, STAYING = 1536, 512
# The shortest piece that is cut off an example to fill a sequence.
SHORTEST_PIECE = 16

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_TAIL = np.zeros(256, dtype=bool)
_TAIL[list(b"!\"#$%&()*+,-./:;=?@[]^_`{}~")] = True


class Limits(NamedTuple):
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class WordEncoder:
    """Token ids of whole texts from a memory of words.

    The tokenizers meant here never join text across white space, nor a letter
    or digit with ASCII punctuation after it, so ids of a text are those of its
    words and word ends in order. Words with an apostrophe before their end or
    a special token's ``|`` stay whole."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.place = np.zeros((0, 2), dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _units(self, found: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of words and of the punctuation after them, and the
        number of units before each text."""
        cut = found.ends.copy()
        for _ in range(4):
            last = found.data[cut - 1]
            cut -= _TAIL[last] & (cut - 1 > found.starts)
        cut = np.where(_ALNUM[found.data[cut - 1]], cut, found.ends)
        starts = np.stack([found.starts, cut], axis=1).ravel()
        ends = np.stack([cut, found.ends], axis=1).ravel()
        filled = ends > starts
        before = np.concatenate(([0], np.cumsum(filled)))
        return starts[filled], ends[filled], before[2 * found.first]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(e) for e in encoded], dtype=np.int64)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, *(np.array(e, dtype=np.uint32) for e in encoded)])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place = np.insert(self.place, at, np.stack([starts, sizes], axis=1), axis=0)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        found = words.find_words(texts)
        starts, ends, first = self._units(found)
        hashes, sample, which = np.unique(words.text_hashes(found.data, starts, ends),
                                          return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            data = found.data.tobytes()
            self._learn(hashes[new], [data[starts[i]:ends[i]].decode() for i in sample[new]])
        place = self.place[np.searchsorted(self.known, hashes)][which] if len(hashes) else self.place[:0]
        begins, sizes = place[:, 0], place[:, 1]
        before = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(begins - before[:-1], sizes) + np.arange(before[-1])]
        return np.split(ids, before[first[1:-1]])


_encoders: dict[str, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """This process's encoder, whose memory serves all its tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


class Piece(NamedTuple):
    """Ids start to end of an example, of which the first ``prompt`` bear no loss."""

    example: int
    start: int
    end: int
    prompt: int


def fill_sequences(waiting: list[Piece], limits: Limits, staying: int = 0) -> tuple[list[list[Piece]], list[Piece]]:
    """Place pieces until at most ``staying`` are left; returns sequences and the rest.

    Where no piece fits whole, part of the longest fills the sequence up."""
    example, start, end, prompt = np.array(waiting, dtype=np.int64).reshape(-1, 4).T.copy()
    tokens, loss = end - start, end - np.maximum(start, np.minimum(prompt, end))
    left, sequences = len(waiting), []
    scale = np.array(limits, dtype=float) ** 2
    while left > staying:
        room, taken = np.array(limits), []
        while left and room[1]:
            gain = tokens * (room[0] / scale[0]) + room[1] / scale[1] + loss * (room[2] / scale[2])
            gain[(tokens > room[0]) | (loss > room[2]) | (tokens == 0)] = -1
            best = int(gain.argmax())
            size = int(tokens[best])
            if gain[best] < 0:
                best = int(tokens.argmax())
                free = max(0, int(prompt[best] - start[best]))
                size = min(int(room[0]), free + int(room[2]), int(tokens[best]))
                if size < SHORTEST_PIECE:
                    break
            taken.append(Piece(int(example[best]), int(start[best]), int(start[best]) + size, int(prompt[best])))
            spent = loss[best]
            start[best] += size
            tokens[best] -= size
            loss[best] = end[best] - max(start[best], min(prompt[best], end[best]))
            left -= tokens[best] == 0
            room = room - (size, 1, spent - loss[best])
        sequences.append(taken)
    rest = np.flatnonzero(tokens)
    return sequences, [Piece(*map(int, p)) for p in zip(example[rest], start[rest], end[rest], prompt[rest])]


def pack_documents(documents: DataFrame, tokenizer_path: str, limits: Limits = Limits(),
                   prompt_tokens: str | None = None) -> DataFrame:
    """Cut all documents into pieces and place them in sequences.

    A document is the ids of its whole text and the end id; a null text is
    empty. Returns one row per piece: ``doc_id``, ``start`` and ``length`` among
    the document's ids, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``, the piece's place in the sequence. Texts
    longer than a sequence fill whole ones first. All ids bear loss, except
    the first of each row if the column ``prompt_tokens`` names their number.

    Each task packs its own partition and leaves at most one sequence short, so
    rows never move. Sequence ids hold the partition's number; they are stable
    as long as the input keeps its partitions, as stored files do."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    prompt = F.col(prompt_tokens) if prompt_tokens else F.lit(0)
    rows = documents.select("doc_id", "text", F.coalesce(prompt.cast("long"), F.lit(0)).alias("prompt"))

    def pack(batches):
        encoder = word_encoder(definition.value)
        partition = TaskContext.get().partitionId()
        ids: dict[int, np.ndarray] = {}
        names: dict[int, int | None] = {}
        waiting: list[Piece] = []
        numbers = {"example": 0, "sequence": partition << 32}

        def write(sequences: list[list[Piece]]) -> pa.RecordBatch:
            placed = []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    placed.append((piece, numbers["sequence"], offset))
                    offset += piece.end - piece.start
                numbers["sequence"] += 1
            column = lambda f, kind=pa.int64(): pa.array([f(*p) for p in placed], kind)
            return pa.record_batch({
                "doc_id": column(lambda p, s, o: names[p.example]), "start": column(lambda p, s, o: p.start),
                "length": column(lambda p, s, o: p.end - p.start),
                "ids": column(lambda p, s, o: ids[p.example][p.start:p.end].tobytes(), pa.binary()),
                "doc_tokens": column(lambda p, s, o: len(ids[p.example])),
                "sequence_id": column(lambda p, s, o: s), "offset": column(lambda p, s, o: o)})

        for batch in words.steps(batches):
            whole = []
            for name, prompt, found in zip(batch.column("doc_id").to_pylist(), batch.column("prompt").to_pylist(),
                                           encoder.encode(batch.column("text"))):
                example = numbers["example"]
                numbers["example"] += 1
                names[example], ids[example] = name, np.append(found, np.uint32(END_ID))
                piece = Piece(example, 0, len(ids[example]), prompt)
                while piece.end - piece.start >= limits.tokens and limits.loss_tokens >= limits.tokens:
                    middle = piece.start + limits.tokens
                    whole.append([piece._replace(end=middle)])
                    piece = piece._replace(start=middle)
                if piece.end > piece.start:
                    waiting.append(piece)
            if len(waiting) > WAITING:
                more, waiting = fill_sequences(waiting, limits, STAYING)
                whole += more
            if whole:
                yield write(whole)
                kept = {p.example for p in waiting}
                ids, names = ({k: v for k, v in held.items() if k in kept} for held in (ids, names))
        yield write(fill_sequences(waiting, limits)[0])

    return rows.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stored documents as pieces of sequences, with a check sum of each
    piece's ids; TOKENIZER_DIR names the tokenizer's folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
