"""Near-duplicate embeddings by p-stable hashing and exact cosine checks.

Normalised vectors are projected on Gaussian directions. The quantised projections of a table name
a bucket, and vectors that share a bucket in any of the tables are compared exactly. Equal vectors
are compared once, and large buckets are split into blocks that are compared pairwise, so no task
holds more than two blocks. Pairs aren't written out: a block returns link counts and at most one
link per vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.components import connected_components
from clickledger.sources.tables import save_table

# Unit vectors of cosine 0.95 lie 0.32 apart and share a projection cell of width 2 with a chance of
# 0.87, hence a bucket of 12 projections with 0.2, and one of 24 buckets with 0.995. At cosine 0.98
# that is 0.9999. Unrelated vectors share a bucket with a chance of 1 in 6,000: for billions of
# vectors, raise PROJECTIONS (and TABLES with it).
TABLES, PROJECTIONS, CELL_WIDTH = 24, 12, 2.0
BLOCK_VECTORS = 1_000


@lru_cache(maxsize=8)
def _directions(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(dimensions)
    return (random.standard_normal((dimensions, TABLES * PROJECTIONS)),
            random.uniform(0, CELL_WIDTH, TABLES * PROJECTIONS))


def _unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _bucket(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    weights = np.random.default_rng(7).integers(1, 1 << 62, PROJECTIONS, np.int64) | 1
    for frame in frames:
        for size, rows in frame.groupby(frame["embedding"].map(len)):
            directions, shifts = _directions(size)
            cells = np.floor((_unit(rows["embedding"]) @ directions + shifts) / CELL_WIDTH).astype(np.int64)
            keys = (cells.reshape(-1, TABLES, PROJECTIONS) * weights).sum(axis=2)
            # The high bits are the well-mixed ones; vectors of another length never meet.
            yield rows.assign(buckets=list(((keys >> 32) ^ size).astype(np.int32)))


def _linker(least: float):
    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, _, _, first, second = key
        ids, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        unit, buckets = _unit(rows["embedding"]), np.array(rows["buckets"].tolist())
        block = rows["block"].to_numpy()
        left, right = np.nonzero(np.triu(unit @ unit.T >= least, 1))
        # Another table may have the pair too: the first one counts it.
        new = ((buckets[left, table] == buckets[right, table])
               & ~(buckets[left, :table] == buckets[right, :table]).any(axis=1))
        if first != second:
            new &= block[left] != block[right]
        left, right = left[new], right[new]
        links = (np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids)))
        group, before = np.arange(len(ids)), None
        while before is None or (group != before).any():
            before = group.copy()
            np.minimum.at(group, left, before[right])
            np.minimum.at(group, right, before[left])
        some = links > 0
        return pd.DataFrame({"a": ids[some], "b": ids[group[some]], "links": links[some].astype(np.int64)})

    return link


def near_vector_groups(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link all pairs of ``vectors`` (``vec_id``, ``embedding``) whose cosine is ``cosine`` or more.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reached over links, its own included) and ``kept`` (whether that
    is its own id). Labels and other columns are ignored.

    A vector that is null, empty or all zero, or holds a null or non-finite component, links with
    nothing, as do a vector without an id and vectors of different lengths. Rows that repeat an id
    are vectors of one item and count as links.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    kind = dict(vectors.dtypes)["embedding"]
    reps = save_table(
        rows.where("embedding is not null").groupBy("embedding")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
        .mapInPandas(_bucket, f"embedding {kind}, rep long, copies long, buckets array<int>"), "vectors")

    keyed = reps.select("rep", F.posexplode("buckets").alias("table", "bucket"))
    shared = save_table(keyed.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    # Small buckets are handled many at a time, a large one alone and in blocks.
    pools = 1 + (shared.agg(F.sum("n")).first()[0] or 0) // (TABLES * BLOCK_VECTORS)
    large = F.col("n") > BLOCK_VECTORS
    shared = shared.select(
        "table", "bucket", large.alias("alone"),
        F.when(large, F.col("bucket")).otherwise(F.pmod(F.hash("bucket"), F.lit(pools))).cast("long").alias("pool"),
        F.when(large, F.ceil(F.col("n") / BLOCK_VECTORS)).otherwise(1).cast("int").alias("blocks"))
    found = save_table(
        reps.select("*", F.posexplode("buckets").alias("table", "bucket")).join(shared, ["table", "bucket"])
        .withColumn("block", F.expr("cast(pmod(xxhash64(rep), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("table", "alone", "pool", F.least("block", "other").alias("first"),
                 F.greatest("block", "other").alias("second"))
        .applyInPandas(_linker(cosine), "a long, b long, links long"), "vector_links")

    groups = connected_components(found)
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    reps = (reps.select("embedding", "rep", "copies").join(links, F.col("rep") == F.col("a"), "left").drop("a")
            .join(groups, F.col("rep") == F.col("node"), "left"))
    own = F.coalesce("component", "rep", "vec_id")
    return (rows.join(reps, "embedding", "left")
            .select("vec_id",
                    F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).cast("long")
                    .alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
