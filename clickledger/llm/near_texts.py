"""Near-duplicate texts by circulant MinHash, banding and exact Jaccard verification.

Two permutations make the whole signature. The first spreads a shingle over a large ring of
positions. The second assigns a rank to every position, and coordinate k is the smallest rank
found k steps further along the ring. A shingle thus contributes one contiguous run of ranks.

Equal shingle sets are first reduced to one representative. Representatives that share a band
fall into one family, and only members of a family are compared, in blocks of bounded size.
Within a block the signatures order the pairs, and pairs that links already connect are skipped.
A group of thousands of near copies therefore yields about one link per member, not all pairs.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.components import connected_components
from clickledger.llm.shingles import mix, shingle_set
from clickledger.sources.tables import save_table

# 32 bands of 6 coordinates miss a pair of similarity 0.8 with a chance of 6 in 100,000, and one
# of 0.85 with a chance of 3 in 10 million.
BANDS, BAND_ROWS = 32, 6
COORDINATES = BANDS * BAND_ROWS
RING_BITS = 20
# Blocks of a family hold about this many shingles and texts at most.
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 1_000


@lru_cache(maxsize=1)
def _ranks() -> np.ndarray:
    """For every ring position, the ranks at it and the positions after it (a view)."""
    ring = np.random.default_rng(20_240_101).permutation(1 << RING_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(
        np.concatenate([ring, ring[:COORDINATES - 1]]), COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a non-empty shingle set."""
    ranks, at = _ranks(), (mix(shingles) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    low = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(at), 2048):
        np.minimum(low, ranks[at[start:start + 2048]].min(axis=0), out=low)
    return low


def _band_keys(signature_: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature_.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands = [], [], []
        for text in batch.column(1):
            found = shingle_set(text.as_py())
            sizes.append(len(found))
            sets.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            bands.append(_band_keys(signature(found)) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "bands"])


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _linker(percent: int):
    """The function that links the texts of one block, or of one block with another."""
    share = percent / 100
    # Five standard deviations below the threshold: the signature never rules out a real link.
    least = share - 5 * (share * (1 - share) / COORDINATES) ** 0.5

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, first, second = key
        rows = rows.sort_values("rep", kind="stable")
        sets = [shingle_set(x) for x in rows["text"]]
        keep = [i for i, (s, want) in enumerate(zip(sets, rows["set_id"]))
                if xxhash.xxh3_128_digest(s.tobytes()) == bytes(want)]
        ids, block = rows["rep"].to_numpy()[keep], rows["block"].to_numpy()[keep]
        sets = [sets[i] for i in keep]
        sizes = np.array([len(s) for s in sets])
        signed = np.array([signature(s) for s in sets]).reshape(-1, COORDINATES)
        found: list[tuple[np.ndarray, ...]] = []
        for i in range(len(sets) - 1):
            fits = 100 * np.minimum(sizes[i + 1:], sizes[i]) >= percent * np.maximum(sizes[i + 1:], sizes[i])
            if first != second:
                fits &= block[i + 1:] != block[i]
            near = np.flatnonzero(fits) + i + 1
            alike = (signed[near] == signed[i]).mean(axis=1)
            near, alike = near[alike >= least], alike[alike >= least]
            found.append((np.full(len(near), i), near, alike))
        links: list[tuple[int, int]] = []
        if found:
            left, right, alike = map(np.concatenate, zip(*found))
            order = np.argsort(-alike, kind="stable")
            left, right = left[order], right[order]
            group = np.arange(len(sets))
            while len(left):
                for a, b in zip(left[:1000], right[:1000]):
                    if group[a] != group[b] and _similar(sets[a], sets[b], percent):
                        group[group == group[b]] = group[a]
                        links.append((ids[a], ids[b]))
                left, right = left[1000:], right[1000:]
                apart = group[left] != group[right]
                left, right = left[apart], right[apart]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def near_text_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group the documents whose five-word shingle sets have a Jaccard similarity of ``percent``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest id reached
    over links, its own included) and ``kept`` (whether that is its own id).

    A null, empty or blank text has an empty set and links with nothing. Rows that repeat an id
    count as one document with several texts. A row without an id links with nothing; its
    component is null and it is kept.
    """
    signed = save_table(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, set_id binary, bands array<long>"), "signatures")
    reps = save_table(
        signed.where("set_id is not null and doc_id is not null").groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("x"))
        .select("set_id", F.col("x.doc_id").alias("rep"), "x.n_shingles", "x.bands"), "text_sets")

    banded = reps.select("rep", F.explode("bands").alias("band"))
    leaders = (banded.groupBy("band").agg(F.min("rep").alias("a"), F.max("rep").alias("last"))
               .where("a < last").drop("last"))
    families = connected_components(
        banded.join(leaders, "band").select("a", F.col("rep").alias("b")))

    members = reps.drop("bands").join(families, F.col("rep") == F.col("node")).drop("node")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    members = save_table(
        members.join(blocks, "component")
        .withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)")), "families")
    # The ids alone are often few enough to send to every executor, where they thin out the texts.
    ids = save_table(members.select("rep"), "family_ids")
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(ids, "rep", "left_semi").join(members, "rep")
    links = (texts.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .groupBy("component", F.least("block", "other").alias("first"),
                      F.greatest("block", "other").alias("second"))
             .applyInPandas(_linker(percent), "a long, b long"))
    groups = connected_components(links)

    by_set = reps.select("set_id", "rep").join(groups, F.col("rep") == F.col("node"), "left")
    own = F.coalesce("component", "rep", "doc_id")
    return (signed.drop("bands").join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_texts(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one document of each group stays.

    It is the one with the smallest id. Of rows that repeat an id one stays; rows without an id all do.
    """
    groups = save_table(near_text_groups(docs, percent), "text_groups")
    dropped = save_table(groups.where("not kept").select("doc_id").distinct(), "dropped_texts")
    repeated = save_table(groups.where("kept and doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated_texts")
    return (docs.join(dropped.union(repeated), "doc_id", "left_anti").select(docs.columns)
            .union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)))
