"""Put documents into shards of near-equal size while equal texts stay together.

Longest-processing-time scheduling: the largest group goes first, always to the shard with the
least load, kept in a heap. A group far smaller than a shard can't upset the balance, so such
groups are first pooled by hash. What is left to schedule has a fixed bound, whatever the number
of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from clickledger.sources.tables import save_table

# Groups over 1/1000 of a shard are scheduled alone: at most 1000 per shard. As many pools hold
# the rest.
POOLS_PER_SHARD = 1_000
ROWS_PER_SLOT_RANGE = 50_000
MIN_SLOT_RANGES = 8
# Bytes that every record takes besides its text.
RECORD_BYTES = 8


def schedule(loads: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(unit, shard) for every (unit, load): largest first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for unit, load in sorted(loads, key=lambda x: (-x[1], x[0])):
        total, shard = heap[0]
        heapq.heapreplace(heap, (total + load, shard))
        placed.append((unit, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) to a shard and a place inside it.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``law`` (``bytes``: shard sizes are near equal), ``shard``, ``slot`` (0, 1, ...
    without gaps in each shard) and ``grown_shard`` (null: this law has no rule for one more shard).

    Null texts count no bytes and form one group, as do empty ones. Repeated rows are all placed,
    in one shard. A group larger than a fair share fills its shard alone. An empty table gives an
    empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = save_table(docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("group")), "shard_rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    pools = shards * POOLS_PER_SHARD
    # Pools take the units 0 to pools - 1; a group of its own keeps its hash, moved clear of them.
    alone = F.when(F.col("group").between(0, pools - 1), F.col("group") - pools).otherwise(F.col("group"))
    units = save_table(
        rows.groupBy("group").agg(F.sum("size").alias("load"))
        .withColumn("unit", F.when(F.col("load") * pools >= total, alone)
                    .otherwise(F.pmod("group", F.lit(pools)))), "shard_units")
    loads = [tuple(x) for x in units.groupBy("unit").agg(F.sum("load")).collect()]
    placed = docs.sparkSession.createDataFrame(
        schedule(loads, shards),
        StructType([StructField("unit", LongType()), StructField("shard", IntegerType())]))
    ranges = MIN_SLOT_RANGES + count // (shards * ROWS_PER_SLOT_RANGE)
    rows = save_table(
        rows.join(units.join(placed, "unit").select("group", "shard"), "group").drop("group")
        .withColumn("range", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(ranges))), "shard_rows")
    starts = (rows.groupBy("shard", "range").agg(F.count("*").alias("n"))
              .withColumn("start", F.sum("n").over(Window.partitionBy("shard").orderBy("range")) - F.col("n")))
    place = Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(place) - 1)
            .join(F.broadcast(starts.drop("n")), ["shard", "range"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("place")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
