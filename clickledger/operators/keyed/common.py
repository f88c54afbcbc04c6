"""Helpers shared by the keyed stores: positions, persisted tables, glob patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def global_positions(df: DataFrame, order: list, pos_col: str = "gpos") -> DataFrame:
    """Adds a dense 0-based position in the total order ``order``.

    The rows are range-partitioned and sorted (so one large key is spread over many tasks),
    the sorted table is checkpointed so that its partitions are fixed, and each row's
    position is its partition's starting offset plus its place inside the partition. Only
    one count per partition reaches the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_ = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    counts = sorted(tuple(r) for r in tagged.groupBy("_pid").count().collect())
    starts, total = [], 0
    for pid, n in counts:
        starts.append((pid, total))
        total += n
    if not starts:
        return sorted_.withColumn(pos_col, F.lit(None).cast("long"))
    offsets = spark.createDataFrame(starts, "_pid int, _start long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(pos_col, F.col("_start") + local)
            .drop("_pid", "_mid", "_start"))


def positions_within(df: DataFrame, group: list[str], order: list, pos_col: str = "pos") -> DataFrame:
    """0-based position of each row inside its group under ``order``.

    Built on :func:`global_positions` over ``group + order`` minus the group's first
    position, so a group with millions of rows is still ranked by many tasks.
    """
    ranked = global_positions(df, [*[F.col(g) for g in group], *order], "_g")
    firsts = ranked.groupBy(*group).agg(F.min("_g").alias("_first"))
    return (ranked.join(firsts, group).withColumn(pos_col, F.col("_g") - F.col("_first"))
            .drop("_g", "_first"))


def top_k_within(df: DataFrame, group: list[str], order: list, k: int,
                 pos_col: str = "pos") -> DataFrame:
    """Rows at positions 0..k-1 of each group; Spark keeps a partial top-k per task."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
            .withColumn(pos_col, (F.col("_rn") - 1).cast("long")).drop("_rn"))


def glob_to_regex(pattern: str) -> str:
    """Whole-string Java regex for a glob: ``*`` any run, ``?`` one character, ``[..]`` a set.

    ``[^..]`` or ``[!..]`` negate a set; a backslash escapes the next character.
    """
    out, i = ["(?s)^"], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "\\" and i + 1 < len(pattern):
            i += 1
            out.append(re.escape(pattern[i]))
        elif c == "[":
            j = pattern.find("]", i + 2 if pattern[i + 1:i + 2] in ("^", "!") else i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = pattern[i + 1:j]
                neg = body[:1] in ("^", "!")
                body = body[1:] if neg else body
                body = body.replace("\\", "\\\\").replace("[", "\\[").replace("&&", "\\&\\&")
                out.append("[" + ("^" if neg else "") + body + "]")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    out.append("\\z")
    return "".join(out)


def matches_glob(col: Column, pattern: str) -> Column:
    return col.rlike(glob_to_regex(pattern))
