"""Idempotent counter sink, lookups and key export."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from clickledger.operators import counters
from clickledger.session import checkpoint_root

SEED = [("20260304", 1, 300), ("20260304", 9, 60), ("20260304", 10, 160)]
SCHEMA = "day string, category_id int, click_count bigint"


def _table(spark):
    return os.path.join(checkpoint_root(spark), f"test-counter-{uuid.uuid4().hex}")


def _totals(spark, path):
    empty = spark.createDataFrame([], SCHEMA)
    rows = counters.category_totals(empty, spark.read.parquet(path)).collect()
    return {(r.day, r.category_id): r.click_count for r in rows}


def test_new_batch_adds_and_replay_replaces(spark):
    path = _table(spark)
    seed = spark.createDataFrame(SEED, SCHEMA)
    counters.save_deltas(seed, path, batch_id=0)
    counters.save_deltas(seed, path, batch_id=1)
    assert _totals(spark, path)[("20260304", 1)] == 600
    counters.save_deltas(seed, path, batch_id=1)
    assert _totals(spark, path) == {("20260304", 1): 600, ("20260304", 9): 120, ("20260304", 10): 320}


def test_empty_save_replaces_the_batch(spark):
    path = _table(spark)
    seed = spark.createDataFrame(SEED, SCHEMA)
    counters.save_deltas(seed, path, batch_id=3)
    counters.save_deltas(seed.limit(0), path, batch_id=3)
    assert _totals(spark, path) == {}


def test_many_batches_in_one_write(spark):
    path = _table(spark)
    rows = [(b, d, c, n) for b in range(3) for d, c, n in SEED]
    deltas = spark.createDataFrame(rows, "batch_id long, " + SCHEMA)
    counters.save_deltas(deltas, path)
    counters.save_deltas(deltas.where(F.col("batch_id") == 2), path)
    assert _totals(spark, path)[("20260304", 9)] == 180


def test_lookup_gives_zero_for_absent_keys(spark):
    totals = spark.createDataFrame(SEED, SCHEMA)
    wanted = spark.createDataFrame([(1, "20260304", 1), (2, "20260304", 1), (3, "20260304", 0),
                                    (4, "20991231", 9)], "lookup_id long, day string, category_id int")
    got = {r.lookup_id: r.click_count
           for r in counters.lookup_counts(wanted, totals, ["day", "category_id"]).collect()}
    assert got == {1: 300, 2: 300, 3: 0, 4: 0}


def test_row_keys_are_not_padded(spark):
    store = spark.createDataFrame(
        [("category", "20260301", None, 10, 5), ("category", "20260301", None, -3, 1),
         ("referrer", "20260301", "a_b.example", 9, 2)],
        "report string, day string, host string, category_id int, click_count bigint")
    got = sorted((r.counter, r.row_key) for r in counters.export_row_keys(store).collect())
    assert got == [("categary_search_cout", "20260301_a_b.example_9"),
                   ("category_clickcount", "20260301_-3"), ("category_clickcount", "20260301_10")]
