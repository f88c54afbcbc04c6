"""Membership sets rebuilt from sadd / srem / smove commands, and set algebra over them.

Every command becomes events on (key, member) pairs: ``sadd`` sets TRUE, ``srem`` FALSE,
and an ``smove`` (to another key) sets FALSE on its source and, on its target, "TRUE if the
source held the member just before, else unchanged". The target's value is therefore the
OR of two earlier events: the source's previous event and the target's previous event.
Only those arrival events are unknown up front; they form a small dependency graph (one
node per move) that is resolved by repeated joins, which also shorten chains of moves. A member's
presence in a set is the value of the newest event of the pair: an aggregate, combined
map-side, so neither a hot set nor a hot member is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.session import checkpoint_root

PAIR = ["key", "member"]
_ADD, _REMOVE, _ARRIVE = 1, 0, 2


def _events(ops: DataFrame) -> DataFrame:
    """(key, member, seq, kind, src): one event per pair a command touches."""
    base = ops.select("seq", "op", "key", "member", "target")
    moves = base.where((F.col("op") == "smove") & F.col("target").isNotNull()
                       & (F.col("target") != F.col("key")))
    simple = base.where(F.col("op").isin("sadd", "srem")).select(
        "key", "member", "seq",
        F.when(F.col("op") == "sadd", F.lit(_ADD)).otherwise(F.lit(_REMOVE)).alias("kind"),
        F.lit(None).cast("string").alias("src"))
    leave = moves.select("key", "member", "seq", F.lit(_REMOVE).alias("kind"),
                         F.lit(None).cast("string").alias("src"))
    arrive = moves.select(F.col("target").alias("key"), "member", "seq",
                          F.lit(_ARRIVE).alias("kind"), F.col("key").alias("src"))
    return simple.unionByName(leave).unionByName(arrive)


def _resolve_arrivals(events: DataFrame) -> DataFrame:
    """(key, member, seq, present) for every arrival event."""
    nodes, known = _resolve(events)
    return known.join(nodes.select("key", "member", "seq"), ["key", "member", "seq"], "left_semi")


def _follow(side: str) -> tuple[Column, Column]:
    """What a pointer's target says: its value if known, else where to look next.

    A target that itself waits for one event only is skipped, so chains of moves halve every round.
    """
    at, there = F.col(side), F.col(f"{side}_event")
    value = F.when(at.isNull(), False).otherwise(there["present"])
    single = F.when(there["second"].isNull(), there["first"]).when(there["first"].isNull(), there["second"])
    return value, F.when(value.isNull(), F.coalesce(single, at))


def _resolve(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The move nodes (arrival, source and target predecessors) and every needed value."""
    spark = events.sparkSession
    checkpoint_root(spark)
    # Only pairs a move touches (as source or target) need their event order.
    moved = events.where(F.col("kind") == _ARRIVE)
    pairs = (moved.select("key", "member")
             .unionByName(moved.select(F.col("src").alias("key"), "member")).distinct())
    w = Window.partitionBy(*PAIR).orderBy("seq")
    ev = (events.join(pairs, PAIR, "left_semi")
          .withColumn("prev_seq", F.lag("seq").over(w)).checkpoint(eager=True))
    arrivals = ev.where(F.col("kind") == _ARRIVE).select(
        "key", "member", "seq", "src", F.col("prev_seq").alias("d2_seq"))
    leaving = ev.where(F.col("kind") == _REMOVE).select(
        F.col("key").alias("src"), "member", "seq", F.col("prev_seq").alias("d1_seq"))
    nodes = arrivals.join(leaving, ["src", "member", "seq"], "left").checkpoint(eager=True)
    # Every event an arrival depends on is known, or an arrival that waits for up to two others.
    refs = (nodes.select(F.col("src").alias("key"), "member", F.col("d1_seq").alias("seq"))
            .unionByName(nodes.select("key", "member", F.col("d2_seq").alias("seq")))
            .where(F.col("seq").isNotNull()).distinct())
    no_event = F.lit(None).cast("struct<key: string, seq: bigint>")
    known = (ev.where(F.col("kind") != _ARRIVE).join(refs, ["key", "member", "seq"], "left_semi")
             .select("key", "member", "seq", (F.col("kind") == _ADD).alias("present"),
                     no_event.alias("first"), no_event.alias("second")))
    waits = nodes.select(
        "key", "member", "seq", F.lit(None).cast("boolean").alias("present"),
        F.when(F.col("d1_seq").isNotNull(), F.struct(F.col("src").alias("key"), F.col("d1_seq").alias("seq"))).alias("first"),
        F.when(F.col("d2_seq").isNotNull(), F.struct("key", F.col("d2_seq").alias("seq"))).alias("second"))
    state = known.unionByName(waits).checkpoint(eager=True)
    # The oldest open arrival always gets its value, so this comes to an end.
    while not state.where(F.col("present").isNull()).isEmpty():
        step = state.where(F.col("present").isNull())
        for side in ("first", "second"):
            there = state.select("member", F.struct("key", "seq").alias(side),
                                 F.struct("present", "first", "second").alias(f"{side}_event"))
            step = step.join(there, ["member", side], "left")
        (one, first), (other, second) = _follow("first"), _follow("second")
        step = step.select("key", "member", "seq", F.when(one | other, True).when(~one & ~other, False).alias("present"),
                           first.alias("first"), F.when(~first.eqNullSafe(second), second).alias("second"))
        state = state.where(F.col("present").isNotNull()).unionByName(step).checkpoint(eager=True)
    return nodes, state.select("key", "member", "seq", "present")


def set_state(ops: DataFrame) -> DataFrame:
    """Current (key, member) rows after every command."""
    events = _events(ops)
    last = (events.groupBy(*PAIR).agg(F.max_by(F.struct("seq", "kind"), "seq").alias("e"))
            .select(*PAIR, F.col("e.seq").alias("seq"), F.col("e.kind").alias("kind")))
    arrivals = _resolve_arrivals(events)
    return (last.join(arrivals, ["key", "member", "seq"], "left")
            .where((F.col("kind") == _ADD) | ((F.col("kind") == _ARRIVE) & F.col("present")))
            .select(*PAIR))


def move_audit(ops: DataFrame) -> DataFrame:
    """Every smove with ``moved``: the source held the member then and the target differs."""
    moves = ops.where(F.col("op") == "smove").select("seq", "key", "member", "target")
    nodes, known = _resolve(_events(ops))
    held = nodes.join(
        known.select(F.col("key").alias("src"), "member", F.col("seq").alias("d1_seq"), "present"),
        ["src", "member", "d1_seq"], "left")
    held = held.select("seq", F.coalesce(F.col("present"), F.lit(False)).alias("held"))
    return (moves.join(held, "seq", "left")
            .select("seq", "key", "member", "target",
                    F.coalesce(F.col("held"), F.lit(False)).alias("moved")))


def named_keys(ops: DataFrame) -> DataFrame:
    """Every key or non-null target the commands mention."""
    return (ops.select("key").unionByName(ops.where(F.col("target").isNotNull())
                                          .select(F.col("target").alias("key"))).distinct())


def set_sizes(members: DataFrame, keys: DataFrame) -> DataFrame:
    """Size of each requested set, 0 when it has no members."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    return (keys.join(sizes, "key", "left")
            .select("key", F.coalesce(F.col("size"), F.lit(0).cast("long")).alias("size")))


def set_contains(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """``is_member`` for each requested (key, member)."""
    flagged = members.select(*PAIR, F.lit(True).alias("hit"))
    return (pairs.join(flagged, PAIR, "left")
            .select(*PAIR, F.coalesce(F.col("hit"), F.lit(False)).alias("is_member")))


def set_union(members: DataFrame, which: Column) -> DataFrame:
    """Distinct members of every set whose key satisfies ``which``."""
    return members.where(which).select("member").distinct()


def set_intersect_with(members: DataFrame, other_key: str) -> DataFrame:
    """For every set but ``other_key``: its members that ``other_key`` also holds."""
    other = members.where(F.col("key") == other_key).select("member")
    return members.where(F.col("key") != other_key).join(other, "member", "left_semi").select(*PAIR)


def set_difference_with(members: DataFrame, other_key: str) -> DataFrame:
    """For every set but ``other_key``: its members that ``other_key`` lacks."""
    other = members.where(F.col("key") == other_key).select("member")
    return members.where(F.col("key") != other_key).join(other, "member", "left_anti").select(*PAIR)


def store_sets(members: DataFrame, dest_keys: DataFrame, new_members: DataFrame) -> DataFrame:
    """Overwrite the sets named in ``dest_keys`` with ``new_members`` (key, member).

    Old contents of every destination are dropped first, so a destination with no new
    members ends up absent; all other sets are unchanged.
    """
    kept = members.join(dest_keys.select("key").distinct(), "key", "left_anti")
    return kept.unionByName(new_members.select(*PAIR).distinct())


def set_intersect_all(members: DataFrame, keys: DataFrame) -> DataFrame:
    """Members of every set named in ``keys``; none if one of them doesn't exist.

    Each member is counted over the named sets, so any number of sets takes one shuffle.
    """
    keys = keys.select("key").distinct()
    held = members.join(keys, "key", "left_semi").groupBy("member").agg(F.count(F.lit(1)).alias("sets"))
    return held.join(keys.agg(F.count(F.lit(1)).alias("sets")), "sets").select("member")


def set_only_in_one(members: DataFrame, group: Column) -> DataFrame:
    """For every set, its members in no other set of the same ``group``; a null group takes no part."""
    rows = members.select(*PAIR, group.alias("group")).where(F.col("group").isNotNull())
    return (rows.groupBy("group", "member").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("sets"))
            .where(F.col("sets") == 1).select(*PAIR))


def sample_pop(members: DataFrame, seed: int) -> DataFrame:
    """Flags one pseudo-randomly drawn member of every set (``popped``).

    The draw is the member with the smallest seeded 64-bit hash, found by an aggregate that
    combines map-side, so a huge set is not gathered into one task; any member can be drawn
    and a given seed always draws the same one (task retries agree).
    """
    h = F.xxhash64(F.lit(seed), F.col("key"), F.col("member"))
    drawn = (members.groupBy("key").agg(F.min_by("member", F.struct(h, F.col("member"))).alias("drawn")))
    return (members.join(drawn, "key")
            .select(*PAIR, (F.col("member") == F.col("drawn")).alias("popped")))
