"""Approximate nearest neighbours by an adaptive scan of the dimensions.

Vectors lie in lists around centroids, and a query scans the lists whose centroids are nearest. Within
a list the vectors are turned by a random rotation and stored in blocks of columns. The distance over
the first columns then estimates the whole one, and a candidate is given up as soon as a hypothesis
test says that it lies beyond the best found so far. What survives is measured on the original vectors.

Centroids, and the number of lists that a query has to scan, are fitted on a sample of at most about
``SAMPLE_VECTORS`` vectors; every vector is then put into a list. Vectors without any structure need most
of the lists, clustered ones few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.sources.tables import save_table

SAMPLE_VECTORS = 20_000
# Up to MOST_LISTS lists of about LIST_VECTORS vectors each; larger lists are scanned in blocks.
LIST_VECTORS, MOST_LISTS, BLOCK_VECTORS = 250, 256, 20_000
# Queries that one task holds at a time.
PACK_QUERIES = 5_000
# Share of the sample's true neighbours that the scanned lists have to hold.
FOUND = 0.98
# The test gives up a candidate if its distance over d columns is (1 + DOUBT / sqrt(d)) times too large.
COLUMNS, DOUBT = 16, 2.1


def _rows(vectors) -> np.ndarray:
    return np.array(list(vectors), np.float64)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices; good enough to choose lists by."""
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def fit_lists(sample: np.ndarray, lists: int, k: int) -> tuple[np.ndarray, int]:
    """Centroids of at most ``lists`` lists, and how many of them hold the k nearest of a vector."""
    random = np.random.default_rng(len(sample))
    distinct = np.unique(sample, axis=0)
    centroids = distinct[random.permutation(len(distinct))[:lists]]
    for _ in range(10):
        own = _squares(sample, centroids).argmin(axis=1)
        order = np.argsort(own, kind="stable")
        used, starts = np.unique(own[order], return_index=True)
        centroids[used] = np.add.reduceat(sample[order], starts) / np.bincount(own)[used][:, None]
    own = _squares(sample, centroids).argmin(axis=1)
    asked = random.permutation(len(sample))[:500]
    near = np.argsort(_squares(sample[asked], sample), axis=1)[:, :k + 1]
    place = np.argsort(np.argsort(_squares(sample[asked], centroids), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(place, own[near], 1), axis=None)
    return centroids, int(needed[int(FOUND * (len(needed) - 1))]) + 1


def _assigner(indexes: dict[int, tuple[np.ndarray, int]]):
    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["embedding"].map(len)):
                near = _squares(_rows(rows["embedding"]), indexes[size][0]).argmin(axis=1) if size in indexes else 0
                yield rows.assign(size=size, list=near)

    return assign


def _prober(indexes: dict[int, tuple[np.ndarray, int]], filled: dict[tuple[int, int], int], k: int):
    """The lists that each query scans: as many as fitted, and more if they hold too few vectors."""
    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby("size"):
                centroids, scanned = indexes.get(size, (np.zeros((1, size)), 1))
                held = np.array([filled.get((size, i), 0) for i in range(len(centroids))])
                order = np.argsort(_squares(_rows(rows["embedding"]), centroids), axis=1, kind="stable")
                enough = (np.cumsum(held[order], axis=1) <= k).sum(axis=1) + 1
                yield rows.assign(lists=[near[:max(scanned, n)] for near, n in zip(order, enough)])

    return probe


@lru_cache(maxsize=4)
def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))[0]


def scan(query: np.ndarray, blocks: list[np.ndarray], k: int, chunk: int = 1_000) -> np.ndarray:
    """Candidates that may be among the k nearest of a rotated query; ``blocks`` hold their columns."""
    dimensions, count = len(query), len(blocks[0])
    best, limit = [], np.inf
    for start in [0, *range(4 * k, count, chunk)]:
        at = np.arange(start, min(count, start + chunk if start else 4 * k))
        part, seen = np.zeros(len(at)), 0
        for block in blocks:
            part += ((block[at] - query[seen:seen + block.shape[1]]) ** 2).sum(axis=1)
            seen += block.shape[1]
            doubt = 1 + DOUBT / np.sqrt(seen) if seen < dimensions else 1 + 1e-9
            stays = part * (dimensions / seen) <= limit * doubt ** 2
            at, part = at[stays], part[stays]
        best.append((at, part))
        found = np.concatenate([x[1] for x in best])
        if len(found) > k:
            limit = np.partition(found, k - 1)[k - 1]
    at, part = (np.concatenate(x) for x in zip(*best))
    return at[part <= limit * (1 + 1e-9)]


def _searcher(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            ids, original, asked = vectors["vec_id"].to_numpy(), _rows(vectors["embedding"]), _rows(queries["embedding"])
            turn = _rotation(original.shape[1])
            turned = original @ turn
            blocks = [np.ascontiguousarray(turned[:, i:i + COLUMNS]) for i in range(0, turned.shape[1], COLUMNS)]
            for query_id, query, turned_query in zip(queries["query_id"], asked, asked @ turn):
                at = scan(turned_query, blocks, k + 1)
                at = at[ids[at] != query_id]
                score = np.sqrt(((original[at] - query) ** 2).sum(axis=1))
                first = np.lexsort((ids[at], score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][first], "score": score[first]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest vectors found for each row of ``vectors`` (``vec_id``, ``embedding``) with ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance of the
    original vectors in double precision. Equal distances are ordered by the smaller id. Every other row is
    a candidate, and a query gets k rows unless there are fewer candidates.

    A vector that is null, empty or all zero, or holds a null or non-finite component, takes no part, nor
    does a row without an id. Vectors of different lengths are never compared. Rows that repeat an id are
    each a candidate for others, but not for one another. Other columns are ignored.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    kind = dict(rows.dtypes)["embedding"]

    counts = dict(map(tuple, rows.groupBy(F.size("embedding")).count().collect()))
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < (SAMPLE_VECTORS << 30) // max(1, sum(counts.values()))
    sample = rows.where(drawn).select("embedding").toArrow()["embedding"].to_pylist()
    indexes = {}
    for size, count in counts.items():
        some = [x for x in sample if len(x) == size]
        if some:
            indexes[size] = fit_lists(_rows(some), min(MOST_LISTS, 1 + count // LIST_VECTORS), k)

    listed = save_table(rows.mapInPandas(
        _assigner(indexes), f"vec_id long, embedding {kind}, asks boolean, size int, list int"), "vector_lists")
    sizes = listed.groupBy("size", "list").agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).collect()
    packs = 1 + sum(x["asking"] for x in sizes) // PACK_QUERIES
    large = [F.lit(value) for x in sizes if x["n"] >= BLOCK_VECTORS
             for value in (f"{x['size']}-{x['list']}", 1 + x["n"] // BLOCK_VECTORS)]
    blocks = F.coalesce(F.create_map(*large)[F.concat_ws("-", "size", "list")], F.lit(1)) if large else F.lit(1)
    candidates = (listed.select("vec_id", "embedding", "size", "list", blocks.alias("blocks"))
                  .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
                  .withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))))
    queries = (listed.where("asks").select(F.col("vec_id").alias("query_id"), "embedding", "size")
               .mapInPandas(_prober(indexes, {(x["size"], x["list"]): x["n"] for x in sizes}, k),
                            f"query_id long, embedding {kind}, size int, lists array<int>")
               .withColumn("pack", F.pmod(F.xxhash64("query_id"), F.lit(packs)))
               .withColumn("list", F.explode("lists")).drop("lists")
               .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))
    task = ["size", "list", "block", "pack"]
    found = (candidates.groupBy(*[F.col(c).cast("long") for c in task])
             .cogroup(queries.groupBy(*[F.col(c).cast("long") for c in task]))
             .applyInPandas(_searcher(k), "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
