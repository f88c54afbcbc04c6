"""Offset ranges stay cheap to build and to compare with, however many records and gaps there are."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickledger.operators import offsets


def _records(spark, start, end, step=1):
    return spark.range(start, end, step).select(
        F.lit("access-log").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))


def test_runs_are_found_inside_stretches(spark, monkeypatch):
    monkeypatch.setattr(offsets, "STRETCH", 100)
    present = _records(spark, 50, 1000).where("offset != 750").withColumn("copies", F.lit(0))
    runs = offsets.stretch_runs(present)
    assert runs.count() == 11
    assert [tuple(r[2:]) for r in offsets.merge_ranges(runs).orderBy("first_offset").collect()] == [
        (50, 749, 0), (751, 999, 0)]


def test_records_meet_only_ranges_near_them(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 10)
    ranges = spark.createDataFrame([("access-log", 0, 5, 34, 0), ("access-log", 0, 36, 36, 0), ("access-log", 1, 0, 99, 0)],
                                   "topic string, partition int, first_offset long, last_offset long, copies long")
    left = offsets.without_ranges(_records(spark, 0, 40), ranges)
    assert sorted(r.offset for r in left.collect()) == [0, 1, 2, 3, 4, 35, 37, 38, 39]
    # The block is one of the join's keys, so a record isn't compared with all ranges of its partition.
    join = next(line for line in left._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftAnti" in line)
    assert "FLOOR" in join.split("LeftAnti")[0].upper() or "block" in join.split("LeftAnti")[0]
