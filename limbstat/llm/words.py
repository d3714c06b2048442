"""Words and word windows of whole Arrow text columns as 64-bit hashes.

A word is a run of bytes other than space and the ASCII controls 9 to 13;
texts are UTF-8, so the split never cuts a character. All steps run over the
bytes of many texts at once. A word's hash mixes its bytes eight at a time with
their place; a window's is a difference of two running sums over word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one vectorised step holds; a longer text is one step.
STEP_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on all input bits."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[str, np.ndarray] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < length:
        size = max(length, STEP_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal ranges hash alike anywhere."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], dtype=np.uint64, out=sums[1:])
    found = (sums[ends] - sums[starts]) * down[starts]
    return mix(found + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of several texts. Text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 borders of its rows."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    borders = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or borders[-1] == borders[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[borders[0]: borders[-1]]
    return data, borders - borders[0]


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z as a-z."""
    return _LOWER[data]


def find_words(texts: pa.Array, lower: bool = False, inside_word: np.ndarray = _IS_WORD) -> Words:
    """Split texts into words; a null text has none. ``lower`` maps A-Z to a-z.

    ``inside_word`` tells for each of the 256 bytes whether it belongs to words."""
    data, borders = text_buffer(texts)
    if lower:
        data = lower_bytes(data)
    inside = inside_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = borders[1:] > borders[:-1]
    heads, tails = borders[:-1][filled], borders[1:][filled] - 1
    begins[heads], stops[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, borders))


def joined_words(words: Words, stays: np.ndarray) -> pa.Array:
    """Each text's words that stay, joined by single spaces."""
    before = np.concatenate(([0], np.cumsum(stays)))[words.first]
    # All words but the first of each text bring the space before them.
    spaces = np.ones(int(before[-1]), dtype=np.int64)
    spaces[before[:-1][before[1:] > before[:-1]]] = 0
    starts, sizes = words.starts[stays] - spaces, (words.ends - words.starts)[stays] + spaces
    ends = np.concatenate(([0], np.cumsum(sizes)))
    data = words.data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    data[ends[:-1][spaces == 1]] = 32
    borders = ends[before]
    return pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(data)).cast(pa.string())


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes data[start:end] for each pair; equal text hashes alike anywhere."""
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=np.append(data, np.zeros(8, dtype=np.uint8)), strides=(1,))
    sizes = ends - starts

    def block(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        unused = 64 - 8 * np.clip(left, 1, 8).astype(np.uint64)
        return eights[at] << unused

    found = mix(block(starts, sizes) + sizes.astype(np.uint64) * np.uint64(_BASE))
    longer = np.flatnonzero(sizes > 8)
    if len(longer):
        more = (sizes[longer] - 1) // 8
        heads = np.cumsum(more) - more
        place = 1 + np.arange(more.sum()) - np.repeat(heads, more)
        at, left = np.repeat(starts[longer], more) + 8 * place, np.repeat(sizes[longer], more) - 8 * place
        blocks = mix(block(at, left) ^ mix(place.astype(np.uint64)))
        found[longer] = mix(found[longer] + np.add.reduceat(blocks, heads))
    return found


def word_hashes(words: Words) -> np.ndarray:
    return text_hashes(words.data, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, ignoring text borders."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return range_hashes(hashes, starts, starts + size)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct word-shingle hashes of each text, A-Z lower-cased.

    A text with fewer words than ``size`` has its whole sequence as its only
    shingle; one without words has an empty set.
    """
    words = find_words(texts, lower=True)
    hashes = word_hashes(words)
    windows = window_hashes(hashes, size)
    found = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= size:
            one = np.sort(windows[low: high - size + 1])
            found.append(one[np.concatenate(([True], one[1:] != one[:-1]))])
        elif high > low:
            found.append(range_hashes(hashes[low:high], np.array([0]), np.array([high - low])))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found


def steps(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about STEP_BYTES of text at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        step = (np.cumsum(sizes, dtype=np.int64) - sizes) // STEP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def as_long(values: np.ndarray) -> pa.Array:
    """64-bit hashes as a column that Spark can hold."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
