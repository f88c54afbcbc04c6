"""Mix document sources to target weights, with built-in column functions only.

Documents get a fixed place in [0, 1) from a hash. A source that must give part of its words
gives the documents below a threshold. The threshold comes from histograms of words by place:
the first level finds the cell in which the budget runs out, and each further level splits only
that cell. Nothing is sorted, and a larger budget always includes the documents of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.sources.tables import save_table

WORD = r"[^\x20\x09-\x0D]+"
# Each level splits a cell into 2^12; three levels tell about 7 * 10^10 places apart.
LEVEL_BITS, LEVELS = 12, 3


def source_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the sources in code-point order, null last, weigh ``cycle`` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, cycle))
    return docs.select("source").distinct().select(
        "source", F.get(weights, (F.row_number().over(order) - 1) % len(cycle)).alias("weight"))


def _targets(sizes: DataFrame, weights: DataFrame, most: int) -> DataFrame:
    """Share all words by weight; no target exceeds ``most`` times its source's own words.

    Sources are taken in the order in which a rising common level reaches their limit. A source
    is at its limit if the level that it and the rest would share is no lower. The first source
    for which it isn't gives the level of all that follow.
    """
    by_limit = Window.orderBy(F.coalesce(F.try_divide("most", "weight"), F.lit(0)), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = F.coalesce(F.try_divide(left, F.sum("weight").over(rest)), F.lit(0))
    return (sizes.withColumnRenamed("source", "own")
            .join(weights, F.col("own").eqNullSafe(F.col("source")), "left")
            .select(F.col("own").alias("source"), "source_size",
                    F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).alias("weight"))
            .withColumn("most", F.when(F.col("weight") > 0, F.col("source_size") * most).otherwise(0))
            .withColumn("level", level)
            .withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("most").cast("double"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def _thresholds(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """(source, below): documents placed below this value fill the part budget of their source."""
    state = plan.select("source", F.lit(0).cast("long").alias("cell"), F.col("part").alias("left"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        words = (sized.where("size > 0").alias("d").join(
                    state.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                    & (F.shiftright("place", shift + LEVEL_BITS) == F.col("cell")))
                 .groupBy("s.source", F.shiftright("place", shift).alias("cell"), "left")
                 .agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
        state = save_table(
            words.withColumn("upto", upto).where("upto > left").groupBy("source")
            .agg(F.min(F.struct("cell", "upto", "words", "left")).alias("x"))
            .select("source", "x.cell", (F.col("x.left") - F.col("x.upto") + F.col("x.words")).alias("left"),
                    F.col("x.words").alias("words")), "mix_cells")
    nearer = (F.col("left") * 2 > F.col("words")).cast("long")
    return state.select("source", (F.col("cell") + nearer).alias("below"))


def _place() -> Column:
    """The fixed place of a document, by its id, or by its text if it has none."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))),
                                64 - LEVEL_BITS * LEVELS)


def _sizes(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return save_table(docs.select("doc_id", "source", _place().alias("place"), words.alias("size")), "sizes")


def _plan(sized: DataFrame, weights: DataFrame | None, most: int) -> DataFrame:
    """Per source its size and target, how often all its documents are taken, and below which place
    once more."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = save_table(
        _targets(sizes, source_weights(sized) if weights is None else weights, most)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")), "mix_targets")
    below = _thresholds(sized, plan).withColumnRenamed("source", "of")
    return save_table(plan.join(below, F.col("source").eqNullSafe(F.col("of")), "left")
                      .select(F.col("source").alias("of"), "source_size", "target", "whole",
                              F.coalesce("below", F.lit(0)).alias("below")), "mix_plan")


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _copies(place: Column) -> Column:
    return (F.col("whole") + (place < F.col("below")).cast("long")).cast("int")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, most: int = 3) -> DataFrame:
    """How often a mix with the given source weights takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; ``weights`` has ``source`` and ``weight``, by
    default 1, 2, 3 in turn. The size of a document is its number of words. The sources share as many
    words as all documents hold, by weight. No source gives more than ``most`` times its words; what
    it can't give goes to the others by weight.

    Returns one row per document: ``doc_id``, ``size``, ``source_size``, ``target`` (words wanted
    of its source), ``taken`` (words taken of it, repeats counted) and ``copies``. Null is a source
    of its own. A source without a positive weight has target 0. A document without words is taken
    like any other and counts 0 words. Rows that repeat an id are taken together; a row without an id
    is placed by its text. An empty table gives an empty result.
    """
    sized = _sizes(docs)
    copies = _copies(F.col("place"))
    return sized.join(_plan(sized, weights, most), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def take_mix(docs: DataFrame, weights: DataFrame | None = None, most: int = 3) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_sources` takes it."""
    plan = _plan(_sizes(docs), weights, most)
    # The row travels as one column, so its other columns may have any name.
    rows = docs.select(F.struct(*map(_quoted, docs.columns)).alias("row"), "source", _place().alias("place"))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("row", F.explode(F.array_repeat(F.lit(0), _copies(F.col("place"))))).select("row.*"))
