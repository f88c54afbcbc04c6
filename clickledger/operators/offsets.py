"""Unbroken offset ranges of topic partitions.

Ranges say which records a table or a stream holds in far fewer rows than the records have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
# Runs are first found inside stretches of this many offsets, so a large partition spreads over tasks.
STRETCH = 100_000
# A record is compared only with ranges that reach into its block of this many offsets.
BLOCK = 10_000


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges (topic, partition, first_offset, last_offset, copies) that touch or overlap."""
    order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reach = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("first_offset") > F.col("reach") + 1).cast("int"), F.lit(1))
    return (ranges.withColumn("reach", reach).withColumn("run", F.sum(starts).over(order))
            .groupBy(*PARTITION, "run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                 F.sum("copies").cast("long").alias("copies")).drop("run"))


def stretch_runs(present: DataFrame) -> DataFrame:
    """The runs of offsets inside each stretch; ``present`` holds every offset once, with its ``copies``."""
    present = present.withColumn("stretch", F.floor(F.col("offset") / STRETCH))
    place = F.row_number().over(Window.partitionBy(*PARTITION, "stretch").orderBy("offset"))
    runs = (present.withColumn("run", F.col("offset") - place).groupBy(*PARTITION, "stretch", "run")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.sum("copies").alias("copies")))
    return runs.select(*PARTITION, "first_offset", "last_offset", "copies")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The longest runs of offsets present in ``records``, and how many further rows repeat them."""
    present = records.groupBy(*PARTITION, "offset").agg((F.count(F.lit(1)) - 1).alias("copies"))
    return merge_ranges(stretch_runs(present))


def without_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``records`` whose offset lies in none of the ``ranges``."""
    first, last = (F.floor(F.col(name) / BLOCK) for name in ("first_offset", "last_offset"))
    held = ranges.withColumn("block", F.explode(F.sequence(first, last))).alias("held")
    same = [records[name].eqNullSafe(F.col(f"held.{name}")) for name in PARTITION]
    block = F.floor(records["offset"] / BLOCK) == F.col("held.block")
    inside = records["offset"].between(F.col("held.first_offset"), F.col("held.last_offset"))
    return records.join(held, [*same, block, inside], "left_anti")
