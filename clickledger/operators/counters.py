"""Stored click counters: idempotent per-batch deltas, totals, lookups and key export.

A counter table is a folder of per-batch deltas partitioned by ``batch_id`` plus the stored
totals it started from. Saving a batch overwrites only its own ``batch_id`` partition
(dynamic partition overwrite), so a replayed batch replaces itself instead of adding again.
Totals are ``seed + sum(deltas)``; the sum is partially aggregated map-side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.reports import CATEGORY_KEY, REFERRER_KEY

CATEGORY_COUNTER = "category_clickcount"
REFERRER_COUNTER = "categary_search_cout"


def save_deltas(deltas: DataFrame, table_path: str, batch_id: int | None = None) -> None:
    """Persist per-batch deltas; each ``batch_id`` present replaces its earlier write.

    ``deltas`` carries a ``batch_id`` column, or one batch's rows and ``batch_id``. A batch given by
    its id is replaced even if it has no rows now.
    """
    if batch_id is not None:
        deltas.write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}"))
        return
    (deltas.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id")
     .parquet(table_path))


def counter_totals(seed: DataFrame, deltas: DataFrame, key: list[str]) -> DataFrame:
    """Stored totals plus every delta, one row per key present in either."""
    parts = seed.select(*key, "click_count").unionByName(deltas.select(*key, "click_count"))
    return parts.groupBy(*key).agg(F.sum("click_count").cast("long").alias("click_count"))


def category_totals(seed: DataFrame, deltas: DataFrame) -> DataFrame:
    return counter_totals(seed, deltas, CATEGORY_KEY)


def referrer_totals(seed: DataFrame, deltas: DataFrame) -> DataFrame:
    return counter_totals(seed, deltas, REFERRER_KEY)


def store_totals(category_seed: DataFrame, referrer_seed: DataFrame, deltas: DataFrame) -> DataFrame:
    """Both counters as one table (report, day, host, category_id, click_count).

    ``deltas`` holds both reports' counts (``report`` is 'category' or 'referrer'); each
    counter is its seed plus its deltas, one row per key present in either.
    """
    category = category_totals(category_seed, deltas.where(F.col("report") == "category"))
    referrer = referrer_totals(referrer_seed, deltas.where(F.col("report") == "referrer"))
    return (category.select(F.lit("category").alias("report"), "day",
                            F.lit(None).cast("string").alias("host"), "category_id", "click_count")
            .unionByName(referrer.select(F.lit("referrer").alias("report"), "day", "host",
                                         "category_id", "click_count")))


def lookup_counts(requests: DataFrame, totals: DataFrame, key: list[str]) -> DataFrame:
    """Answer each request with the stored total of its key, 0 when the key is absent.

    One output row per request, repeated requests included. Adaptive execution broadcasts the
    totals when they are small and falls back to a sort-merge join when they are not.

    Stored keys are never null, and the totals say so with non-nullable key columns: a
    nullable join key would make Spark infer not-null filters and push them down through
    the aggregates into the log parsing, evaluating it a second time.
    """
    types = dict(totals.dtypes)
    filler = {k: F.lit("") if types[k] == "string" else F.lit(0).cast(types[k]) for k in key}
    totals = totals.select(*[F.coalesce(F.col(k), filler[k]).alias(k) for k in key], "click_count")
    joined = requests.join(totals, key, "left")
    return joined.select(*requests.columns,
                         F.coalesce(F.col("click_count"), F.lit(0).cast("long")).alias("click_count"))


def export_row_keys(store: DataFrame) -> DataFrame:
    """Both counters under the store's composed row keys.

    ``store`` holds ``report`` ('category' or 'referrer'), day, host, category_id and
    click_count. Categories are written in plain decimal, so ``20260301_10`` sorts before
    ``20260301_9``; a host may itself contain underscores.
    """
    is_category = F.col("report") == "category"
    cat = F.col("category_id").cast("string")
    return store.select(
        F.when(is_category, F.lit(CATEGORY_COUNTER)).otherwise(F.lit(REFERRER_COUNTER)).alias("counter"),
        F.when(is_category, F.concat_ws("_", "day", cat))
        .otherwise(F.concat_ws("_", "day", "host", cat)).alias("row_key"),
        "click_count")
