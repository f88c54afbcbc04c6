"""Connected components of a link table, by alternating star contraction.

Every round hangs each node's larger neighbours, and then the node itself, under its smallest
neighbour. Each step is a map-side-combined minimum joined back to the links, so the graph stays
distributed and a node with very many links is split by adaptive execution. The number of rounds
grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.sources.tables import save_table


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.array(
        F.struct(F.col("hi").alias("node"), F.col("lo").alias("near")),
        F.struct(F.col("lo").alias("node"), F.col("hi").alias("near")))).alias("x")).select("x.*")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("hi"), F.least("node", "least").alias("lo")))


def _hang_self(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    return (links.join(least, "hi")
            .select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo"))
            .where("hi <> lo").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), which hold long ids.

    The component is the smallest id that the node reaches. Links with a null end or from a node
    to itself are ignored; an empty table gives an empty result.
    """
    a, b = F.col("a"), F.col("b")
    links = save_table(links.where(a != b)
                       .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
                       "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = save_table(_hang_self(_hang_larger(links)), "links")
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(links.select(F.col("lo").alias("node"), "lo").distinct()))
