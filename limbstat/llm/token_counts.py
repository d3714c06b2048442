"""Greedy word-piece counts in one pass, without building the pieces.

The vocabulary is a trie. A failure link leads from a string that cannot grow
to the longest rest of it that can, after the pieces before that rest are
taken off; how many those are is known beforehand. So each byte is read once.
"""

from __future__ import annotations

import json
import os
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from limbstat.llm import words
from limbstat.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
SPACE = 32


class Automaton(NamedTuple):
    """``edges`` are sorted node * 256 + byte with their ``targets``. ``popped``
    counts the pieces that a failure takes off, ``ending`` those of a node's
    whole string."""

    edges: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    ending: np.ndarray


def byte_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file as bytes, special tokens left out.

    Such files write the printable bytes as themselves and the others, in
    order, as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    codes = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    return [bytes(codes[c] for c in piece) for piece in content["model"]["vocab"] if piece not in special]


def build_automaton(pieces: list[bytes]) -> Automaton:
    """Compile a vocabulary. Every single byte counts as a piece, so any text can be cut."""
    children: list[dict[int, int]] = [{}]
    is_piece = [False]
    for piece in [*pieces, *(bytes([b]) for b in range(256))]:
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                is_piece.append(False)
            node = children[node][byte]
        is_piece[node] = True
    failure, popped, ending = ([0] * len(children) for _ in range(3))
    pending = deque([0])
    while pending:
        parent = pending.popleft()
        for byte, node in children[parent].items():
            pending.append(node)
            if is_piece[node]:
                popped[node] = 1
            else:
                rest, taken = failure[parent], popped[parent]
                while byte not in children[rest]:
                    rest, taken = failure[rest], taken + popped[rest]
                failure[node], popped[node] = children[rest][byte], taken
            ending[node] = popped[node] + ending[failure[node]]
    edges = sorted((node * 256 + byte, to) for node, own in enumerate(children) for byte, to in own.items())
    return Automaton(*(np.array(x, dtype=np.int64) for x in ([e for e, _ in edges], [t for _, t in edges],
                                                             failure, popped, ending)))


def _count_pieces(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pieces of each byte range, led by a space; all ranges advance together."""
    edges, targets, failure, popped, ending = automaton
    start = int(targets[np.searchsorted(edges, SPACE)])
    counts, node, at = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), start), starts.copy()
    active = np.flatnonzero(at < ends)
    while len(active):
        key = node[active] * 256 + data[at[active]]
        found = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
        grows = edges[found] == key
        ahead, stuck = active[grows], active[~grows]
        node[ahead] = targets[found[grows]]
        at[ahead] += 1
        counts[stuck] += popped[node[stuck]]
        node[stuck] = failure[node[stuck]]
        active = active[at[active] < ends[active]]
    return counts + ending[node]


def count_tokens(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row.

    Each word, with a space before it, is cut into the longest pieces from its
    left end. White space itself has no pieces, so null and blank texts count
    0. Equal words of a batch are cut once."""
    shared = documents.sparkSession.sparkContext.broadcast(build_automaton(byte_vocabulary(vocabulary_path)))

    def count(batches):
        for batch in words.steps(batches):
            found = words.find_words(batch.column("text"))
            _, first, which = np.unique(words.word_hashes(found), return_index=True, return_inverse=True)
            pieces = _count_pieces(shared.value, found.data, found.starts[first], found.ends[first])
            sums = np.concatenate(([0], np.cumsum(pieces[which])))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(found.first)),
                                   "n_tokens": pa.array(np.diff(sums[found.first]))})

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word-piece counts of all stored documents; TOKENIZER_DIR names the vocabulary's folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, sf_dir, "documents"), path)
