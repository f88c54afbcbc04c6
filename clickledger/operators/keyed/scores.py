"""Leaderboards rebuilt from zadd / zincrby / zrem commands, and reads over them.

Per (key, member) the newest zadd or zrem resets the score (to a value, or to absent) and
every later zincrby adds to it, from 0 when absent. So the state is two aggregates: the
newest reset per member, and the sum of increments after it. Both combine map-side, so a
hot board or member does not land in one task.

A zadd or zincrby without a score is malformed and changes nothing.

Board order is (score, member) ascending, member by bytes; the reverse flips both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.keyed.common import positions_within, top_k_within

PAIR = ["key", "member"]


def score_state(ops: DataFrame) -> DataFrame:
    """Current (key, member, score) of every member present after the last command."""
    ops = ops.where((F.col("op") == "zrem") | F.col("score").isNotNull())
    resets = (ops.where(F.col("op").isin("zadd", "zrem"))
              .groupBy(*PAIR).agg(F.max_by(F.struct("seq", "op", "score"), "seq").alias("r"))
              .select(*PAIR, F.col("r.seq").alias("reset_seq"), F.col("r.op").alias("reset_op"),
                      F.col("r.score").alias("reset_score")))
    incs = ops.where(F.col("op") == "zincrby").select(*PAIR, "seq", "score")
    after = (incs.join(resets.select(*PAIR, "reset_seq"), PAIR, "left")
             .where(F.col("reset_seq").isNull() | (F.col("seq") > F.col("reset_seq")))
             .groupBy(*PAIR).agg(F.sum("score").alias("added")))
    both = resets.join(after, PAIR, "full")
    present = (F.col("reset_op") == "zadd") | F.col("added").isNotNull()
    base = F.when(F.col("reset_op") == "zadd", F.col("reset_score")).otherwise(F.lit(0.0))
    return (both.where(present)
            .select(*PAIR, (base + F.coalesce(F.col("added"), F.lit(0.0))).alias("score")))


def score_count(scores: DataFrame, lo: float, hi: float) -> DataFrame:
    """Members per board, overall and with ``lo <= score <= hi``."""
    return scores.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("score").between(lo, hi)).alias("in_range"))


def score_lookup(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score of each requested (key, member), 0.0 when the member or board is absent."""
    return (pairs.join(scores, PAIR, "left")
            .select(*PAIR, F.coalesce(F.col("score"), F.lit(0.0)).alias("score")))


def score_rank(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """0-based position of each requested member from the bottom and from the top.

    Ranks come from a range-partitioned sort of every board, so even a board holding most
    of the members is ranked by many tasks; both are null for absent members.
    """
    ranked = positions_within(scores, ["key"], [F.col("score"), F.col("member")], "rank")
    sizes = scores.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    ranked = ranked.join(sizes, "key").withColumn("rev_rank", F.col("n") - 1 - F.col("rank"))
    return pairs.join(ranked.select(*PAIR, "rank", "rev_rank"), PAIR, "left")


def score_top(scores: DataFrame, k: int) -> DataFrame:
    """Positions 0..k-1 of every board in reverse order (score, member descending)."""
    top = top_k_within(scores, ["key"], [F.desc("score"), F.desc("member")], k)
    return top.select("key", "pos", "member", "score")


def _in_range(pos, n, start: int, stop: int):
    """``pos`` lies in the inclusive index range start..stop (negative counts from the end)."""
    lo = F.lit(start) + (F.col(n) if start < 0 else F.lit(0))
    hi = F.lit(stop) + (F.col(n) if stop < 0 else F.lit(0))
    return F.col(pos).between(lo, hi)


def _ranked(scores: DataFrame, reverse: bool) -> DataFrame:
    """Every member with its 0-based position in board order (or the reverse) and board size."""
    order = ([F.desc("score"), F.desc("member")] if reverse else [F.col("score"), F.col("member")])
    sizes = scores.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    return positions_within(scores, ["key"], order, "pos").join(sizes, "key")


def score_rank_range(scores: DataFrame, start: int, stop: int, reverse: bool = False) -> DataFrame:
    """Members at positions start..stop of every board (negative indexes count from the end).

    ``reverse`` reads the board from the top. For a small fixed head (start and stop not
    negative) this keeps a partial top-k per task; otherwise positions come from a
    range-partitioned sort, so a huge board is still ranked by many tasks.
    """
    order = [F.desc("score"), F.desc("member")] if reverse else [F.col("score"), F.col("member")]
    if 0 <= start and 0 <= stop:
        picked = top_k_within(scores, ["key"], order, stop + 1).where(F.col("pos") >= start)
        return picked.select("key", "pos", "member", "score")
    ranked = _ranked(scores, reverse)
    return ranked.where(_in_range("pos", "_n", start, stop)).select("key", "pos", "member", "score")


def score_remove_rank_range(scores: DataFrame, start: int, stop: int) -> DataFrame:
    """Boards without the members at ranks start..stop (board order; negative from the end)."""
    doomed = score_rank_range(scores, start, stop).select(*PAIR)
    return scores.join(doomed, PAIR, "left_anti")


def score_remove_score_range(scores: DataFrame, lo: float, hi: float) -> DataFrame:
    """Boards without the members scoring between ``lo`` and ``hi`` inclusive."""
    return scores.where(~F.col("score").between(lo, hi))


def score_value_range(scores: DataFrame, lo: float, hi: float) -> DataFrame:
    """Members with ``lo <= score <= hi`` in board order, with their position among them."""
    inside = scores.where(F.col("score").between(lo, hi))
    return (positions_within(inside, ["key"], [F.col("score"), F.col("member")], "pos")
            .select("key", "pos", "member", "score"))


def score_trim_lowest(scores: DataFrame, n: int) -> DataFrame:
    """Boards without their ``n`` lowest members (ranks 0..n-1)."""
    return score_remove_rank_range(scores, 0, n - 1)
