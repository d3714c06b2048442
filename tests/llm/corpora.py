"""Small made-up corpora with odd rows, and plain versions of what operators compute."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, names string, label int, score double"


def words(text, lower=False):
    text = text or ""
    if lower:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    return WORD.findall(text)


def odd_documents():
    """Copies, near copies, shared passages, repeated words, nulls, blanks and one
    very long text, with columns whose names operators also use."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ta", "Ro", "mi", "é", "ku") for b in ("n", "lo", "SS", "pe", "ß", "x.")]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    base, passage = text(80), text(30)
    texts = [base, base, base.upper(), None, "", " \n\t ", "one", "one", "two words", "a " * 60, passage, text(20_000)]
    for k in range(12):
        near = base.split(" ")
        near[5 * k + 3] = f"changed{k}"
        texts.append("\n".join(near))
    texts += [f"{text(25)} {passage}\t {text(k)}" for k in range(1, 9)]
    texts += [text(40) for _ in range(5)]
    return [(k, t, "x", k % 3, 0.5) for k, t in enumerate(texts)]
