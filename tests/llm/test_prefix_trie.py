"""The trie of conversation openings against a plain-Python version, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from clickledger.llm.prefix_trie import find_close, prefix_savings


def expected(turns, others=()):
    convs = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    openings = defaultdict(list)
    for conv, said in convs.items():
        said = tuple(x[2:] for x in sorted(said))
        for depth in range(len(said) + 1):
            openings[said[:depth]].append((conv, depth == len(said)))
    out = []
    for path, members in openings.items():
        below = [p for p in openings if p[:len(path)] == path]
        ends = ",".join(str(c) for c, ended in sorted(members) if ended)
        out.append((min(members)[0], len(path), min(openings[path[:-1]])[0] if path else -1, len(members),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(len(q) > len(p) and q[:len(p)] == p for q in below) for p in below),
                    sum((len(openings[p]) - 1) * len(p[-1][1]) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def made_turns(seed):
    """Made-up chats over few different turns, a large group of equal ones, and a long one."""
    draw = random.Random(seed)
    turns = [(c, t if t else None, draw.choice(["user", None]), draw.choice(["Hi", "é" * 40, "", None]), "x")
             for c in range(-5, 60) for t in range(draw.randrange(1, 6))]
    turns += [(c, t, "user", f"same {t}", "x") for c in range(100, 140) for t in range(3)]
    turns += [(140, t, "user", f"same {t}", "x") for t in range(200)]
    return turns + [turns[0], (None, 1, "user", "no conversation", "x")]


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_openings(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = made_turns(batch)
        frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string")
        others = spark.createDataFrame([(c,) for c in (-5, 7, 900, 901, None)], "conv_id long").union(
            frame.select("conv_id"))
        found = prefix_savings(frame.repartition(5), others).collect()
        assert sorted(tuple(-1 if x is None else x for x in r) for r in found) == expected(turns, (900, 901))
        assert prefix_savings(frame.where("conv_id is null")).collect() == []
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_find_close():
    draw = random.Random(2)
    for size in (1, 5, 64, 3_000):
        brackets, still = [1], size
        while still or sum(brackets):
            up = still and (sum(brackets) == 1 or draw.random() < 0.6)
            brackets.append(1 if up else -1)
            still -= bool(up)
        stack, closes = [], {}
        for at, sign in enumerate(brackets):
            stack.append(at) if sign > 0 else closes.__setitem__(stack.pop(), at)
        opens = np.array(sorted(closes))
        assert list(find_close(np.cumsum(brackets), opens)) == [closes[x] for x in opens]
