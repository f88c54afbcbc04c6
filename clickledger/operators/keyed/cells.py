"""Wide-column cells rebuilt from put/delete commands.

A put writes one cell (row_key, family, qualifier); a delete removes the whole family of a
row at that point. A put missing its qualifier or value is malformed and changes nothing.
A cell is present when its newest put is newer than the newest family delete of its row. Both are plain aggregates (combined map-side), then one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.keyed.common import global_positions

CELL = ["row_key", "family", "qualifier"]


def cell_state(ops: DataFrame) -> DataFrame:
    """Current cells: (row_key, family, qualifier, value, seq of the winning put)."""
    puts = (ops.where((F.col("op") == "put") & F.col("qualifier").isNotNull() & F.col("value").isNotNull())
            .groupBy(*CELL).agg(F.max_by(F.struct("seq", "value"), "seq").alias("w"))
            .select(*CELL, F.col("w.value").alias("value"), F.col("w.seq").alias("seq")))
    deletes = (ops.where(F.col("op") == "delete")
               .groupBy("row_key", "family").agg(F.max("seq").alias("deleted_at")))
    return (puts.join(deletes, ["row_key", "family"], "left")
            .where(F.col("deleted_at").isNull() | (F.col("seq") > F.col("deleted_at")))
            .select(*CELL, "value", "seq"))


def cell_lookup(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Newest value of each requested cell; absent cells give no row."""
    return cells.join(requests.select(*CELL).distinct(), CELL, "inner").select(*CELL, "value")


def cell_range_scan(cells: DataFrame, start_row: str) -> DataFrame:
    """Cells from ``start_row`` on, in byte order of (row_key, family, qualifier)."""
    scanned = cells.where(F.col("row_key") >= F.lit(start_row)).select(*CELL, "value")
    return global_positions(scanned, [F.col(c) for c in CELL], "pos").select("pos", *CELL, "value")
