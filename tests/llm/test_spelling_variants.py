"""Spelling variants against a plain-Python version, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from clickledger.llm import spelling_variants as sv


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] if len(a) < len(b) else a[at + 1:] == b[at + 1:]


def expected(texts):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return out


def made_texts(seed=5):
    """Made-up texts over few letters, so that many words are one edit apart; some odd ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abé") for _ in range(draw.randrange(4, 9))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, range(1, 151), k=60)) for _ in range(60)]
    long_word = "x" * 3_000
    return texts + [None, "", " 12 ", "Ärger ärger ÄRGER", f"{long_word} {long_word}y " * 4, "aaaaa×aaaa÷ " * 3]


def check(spark, texts):
    rows = [(i % 50, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = sv.spelling_variants(sv.text_words(docs)).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected(texts)
    assert len({r.word for r in found}) == len(found)


def test_variants(spark):
    check(spark, made_texts())
    check(spark, [None, ""])
    check(spark, ["alone alone alone"])


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(sv, "BLOCK_WORDS", 5)
    check(spark, made_texts(6))
