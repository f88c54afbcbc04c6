"""Find passages of benchmark items inside documents.

Every stretch of a document as long as an item gets a SimHash fingerprint of its word shingles.
Running sums of the fingerprint votes make each stretch cost the same, whatever its length. An
index over blocks of the items' fingerprints returns every item within a Hamming radius. The
weighted-shingle similarity of stretch and item then decides exactly.

Stretches that share too few shingles with all items of their length together are skipped first.
They can't reach the similarity, so this loses nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.shingles import SHINGLE_WORDS, shingles

# At similarity 0.8, fewer than 1 in 1000 fingerprints are further apart than this.
RADIUS = 22
BLOCKS, BLOCK_BITS = 8, 8
# Items are searched in passes of about this much text, so that an executor can hold them.
PASS_BYTES = 32 << 20

_SHIFTS = np.arange(64, dtype=np.uint64)
# Two fingerprints within the radius differ in at most RADIUS // BLOCKS bits of some block.
_NEARBY = np.array([sum(1 << bit for bit in flips) for n in range(RADIUS // BLOCKS + 1)
                    for flips in combinations(range(BLOCK_BITS), n)])


def running_votes(hashes: np.ndarray) -> np.ndarray:
    """Row i sums the votes (+1 or -1 per bit) of the first i shingles."""
    votes = ((hashes[:, None] >> _SHIFTS) & np.uint64(1)).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), votes.cumsum(axis=0, dtype=np.int32)])


def fingerprints(votes: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint per row of summed votes: the bits that won."""
    return ((votes > 0).astype(np.uint64) << _SHIFTS).sum(axis=1, dtype=np.uint64)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted, non-empty array."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles, each weighted by how often it occurs."""
    values, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(which[:len(a)], minlength=len(values))
    in_b = np.bincount(which[len(a):], minlength=len(values))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


class ItemIndex:
    """Benchmark items by fingerprint block; items of under five words are left out."""

    def __init__(self, items: list[tuple[int, str]], least: float):
        listed = [(item_id, shingles(text)) for item_id, text in items
                  if text and len(text.encode().lower().split()) >= SHINGLE_WORDS]
        self.least = least
        self.ids = [item_id for item_id, _ in listed]
        self.shingles = [found for _, found in listed]
        self.prints = np.array([fingerprints(running_votes(s)[-1:])[0] for s in self.shingles], np.uint64)
        self.known = np.unique(np.concatenate([*self.shingles, np.empty(0, np.uint64)]))
        # The shingles of all items of each length, shortest first.
        self.by_length = {length: np.unique(np.concatenate([s for s in self.shingles if len(s) == length]))
                          for length in sorted({len(s) for s in self.shingles})}
        self.blocks: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(BLOCKS)]
        for item, parts in enumerate(self.prints.view(np.uint8).reshape(-1, BLOCKS)):
            for block, part in zip(self.blocks, parts):
                block[int(part)].append(item)

    def near(self, fingerprint: np.uint64) -> np.ndarray:
        """Every item within the radius of a fingerprint."""
        parts = np.array([fingerprint]).view(np.uint8)
        found = {item for block, part in zip(self.blocks, parts)
                 for near in (_NEARBY ^ int(part)).tolist() for item in block.get(near, ())}
        items = np.fromiter(found, np.int64, len(found))
        return items[np.bitwise_count(self.prints[items] ^ fingerprint) <= RADIUS]

    def search(self, text: str | None) -> dict[int, tuple[float, int, int]]:
        """For every item found in a text: similarity, first word and words of its best stretch."""
        found = shingles(text)
        best: dict[int, tuple[float, int, int]] = {}
        if not len(found) or not len(self.known):
            return best
        hits = np.flatnonzero(_among(found, self.known))
        votes = None
        for length, known in self.by_length.items():
            if len(hits) < self.least * length - 1e-9:
                break
            shared = np.zeros(len(found) + 1, np.int64)
            shared[hits + 1] = _among(found[hits], known)
            shared, size = shared.cumsum(), min(length, len(found))
            starts = np.flatnonzero(shared[size:] - shared[:-size] >= self.least * length - 1e-9)
            if not len(starts):
                continue
            votes = running_votes(found) if votes is None else votes
            for start, fingerprint in zip(starts.tolist(), fingerprints(votes[starts + size] - votes[starts])):
                for item in self.near(fingerprint).tolist():
                    if len(self.shingles[item]) != length:
                        continue
                    alike = weighted_similarity(self.shingles[item], found[start:start + size])
                    if alike >= self.least and (item not in best or alike > best[item][0]):
                        best[item] = (alike, start, size + SHINGLE_WORDS - 1)
        return best


def leak_searches(items: DataFrame, least: float = 0.8) -> list[Callable[[Column], Column]]:
    """Column functions from text to the items found in it; each covers a part of ``items``.

    Every match is a struct of ``item_id``, ``similarity``, ``first_word`` and ``n_words``.
    """
    items = items.select("item_id", "text").where("text is not null")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    match = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                       ("first_word", pa.int32()), ("n_words", pa.int32())])

    def searcher(index: ItemIndex) -> Callable[[Column], Column]:
        @F.arrow_udf("array<struct<item_id long, similarity double, first_word int, n_words int>>")
        def search(texts: pa.Array) -> pa.Array:
            return pa.array([[{"item_id": index.ids[item], "similarity": alike, "first_word": start, "n_words": n}
                              for item, (alike, start, n) in index.search(text.as_py()).items()]
                             for text in texts], pa.list_(match))
        return search

    return [searcher(ItemIndex([tuple(x) for x in items.where(
        F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).collect()], least)) for turn in range(passes)]


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Documents of ``docs`` (``doc_id``, ``text``) that hold an item of ``items`` (``item_id``, ``text``).

    A stretch matches if its weighted five-word shingles have a similarity of ``least`` or more with
    the item's. Returns one row per document row and item: ``doc_id``, ``item_id``, ``similarity``,
    ``first_word`` and ``n_words`` of the best stretch (the first one on a tie).

    Items and documents that are null, empty or under five words match nothing. Repeated items are
    all reported. Without documents or items the result is empty.
    """
    return reduce(DataFrame.union, (docs.select("doc_id", F.inline(search("text")))
                                    for search in leak_searches(items, least)))


def drop_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_leaks` finds no item."""
    for search in leak_searches(items, least):
        docs = docs.where(F.size(search("text")) == 0)
    return docs
