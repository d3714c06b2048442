"""URL rules as wildcard patterns that one bit-parallel automaton runs together.

Each symbol of each pattern is one bit of a row of 64-bit words. Reading a
character shifts all bits by one and keeps those whose symbol fits it; a bit
before a ``*`` also keeps itself. All URLs of a batch advance together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.llm import words
from limbstat.tables import read_table

# Stands between host and path; this byte never occurs in UTF-8 text.
BORDER = b"\xff"


class Rule(NamedTuple):
    """Fits URLs whose host is ``host`` or below it and whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


class Masks(NamedTuple):
    """``symbols`` has the bits that each byte fits, ``first`` the patterns' first
    bits, ``anywhere`` those that may begin at any character, ``stay`` the bits
    before a ``*`` and ``last`` each pattern's last bit."""

    symbols: np.ndarray
    first: np.ndarray
    anywhere: np.ndarray
    stay: np.ndarray
    last: np.ndarray


def compile_globs(globs: list[bytes]) -> Masks:
    """Pack patterns of literal bytes, ``?`` (any byte) and ``*`` (any run)."""
    if any(not g.strip(b"*") for g in globs):
        raise ValueError("a pattern needs a symbol other than *")
    size = 1 + sum(len(g) - g.count(b"*") for g in globs) // 64
    symbols, flags = np.zeros((256, size), dtype=np.uint64), np.zeros((3, size), dtype=np.uint64)
    last, bit = [], -1
    for glob in globs:
        begins = True
        for k, symbol in enumerate(glob):
            if symbol == ord("*"):
                if not begins:
                    flags[2, bit // 64] |= np.uint64(1 << bit % 64)
                continue
            bit += 1
            mark = np.uint64(1 << bit % 64)
            symbols[slice(None) if symbol == ord("?") else symbol, bit // 64] |= mark
            if begins:
                flags[0, bit // 64] |= mark
                if k:
                    flags[1, bit // 64] |= mark
            begins = False
        last.append(bit)
    return Masks(symbols, *flags, np.array(last, dtype=np.int64))


def match_globs(masks: Masks, texts: pa.Array) -> np.ndarray:
    """Which patterns (columns) fit which whole texts (rows)."""
    data, borders = words.text_buffer(texts)
    lengths = np.diff(borders)
    order = np.argsort(-lengths, kind="stable")
    starts, left = borders[:-1][order], lengths[order]
    state = np.zeros((len(order), masks.symbols.shape[1]), dtype=np.uint64)
    one, top = np.uint64(1), np.uint64(63)
    for k in range(int(left[0]) if len(left) else 0):
        active = int(np.searchsorted(-left, -k))
        now = state[:active]
        moved = now << one
        moved[:, 1:] |= now[:, :-1] >> top
        moved &= ~masks.first
        moved |= masks.anywhere if k else masks.first
        state[:active] = (moved & masks.symbols[data[starts[:active] + k]]) | (now & masks.stay)
    found = np.zeros((len(order), len(masks.last)), dtype=bool)
    found[order] = (state[:, masks.last // 64] >> (masks.last % 64).astype(np.uint64)) & one != 0
    return found


def judge_urls(pages: DataFrame, rules=RULES, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The host stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, A-Z lower-cased; the path ends before ``?`` or ``#``. A URL that is
    null or has no ``://`` has neither. Of the rules that fit, the longest
    counts (of equal ones the first); where none fits, ``rule`` is null and the
    verdict is ``otherwise``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract("url", pattern, k), F.lit(""))
    parts = pages.select("page_id", F.translate(part(1), upper, upper.lower()).alias("host"), part(2).alias("path"))
    rules = sorted(rules, key=lambda r: -len(r.host + r.path))
    masks = compile_globs([b"*." + r.host.encode() + BORDER + r.path.encode() + b"*" for r in rules])
    names = np.array([*(r.host + r.path for r in rules), None], dtype=object)
    verdicts = np.array([*(r.verdict for r in rules), otherwise], dtype=object)

    def judge(batches):
        for batch in batches:
            hosts, paths = (batch.column(c).cast(pa.binary()) for c in ("host", "path"))
            urls = pa.compute.binary_join_element_wise(pa.scalar(b"."), hosts, BORDER, paths, b"")
            fits = match_globs(masks, urls)
            best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(rules))
            yield pa.record_batch({"page_id": batch.column("page_id"), "host": batch.column("host"),
                                   "path": batch.column("path"), "rule": pa.array(names[best], pa.string()),
                                   "verdict": pa.array(verdicts[best], pa.string())})

    return parts.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on the URL of every stored page."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
