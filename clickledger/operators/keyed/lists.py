"""Ordered lists rebuilt from push / pop / lset / lrem / ltrim, and reads over them.

A list without ``lrem`` is a window on a line of places. Pushes, pops and trims move its two ends, and a
push or an ``lset`` writes one place, so its elements are the last values written between the final ends.
Only the length decides how far the ends move. A log is therefore cut into stretches: each first says how it
changes the length, whatever that was, then all of them run at once with the lengths they start from. No
task holds a list, and one that is only pushed to and popped from spreads over many.

``lrem`` moves the elements behind the removed ones, so such lists are folded in order per key. Both ways
start anew wherever a trim empties the list.

Reads over the result (lengths, slices, trims, sorted views) are joins and aggregates on (key, pos, value)
rows. A command missing an argument its op needs (a pushed value, an index, a count) is malformed and
changes nothing.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.operators.keyed import timeline
from clickledger.operators.keyed.common import positions_within
from clickledger.operators.keyed.replay import replay
from clickledger.operators.keyed.timeline import earlier, log_end
from clickledger.sources.tables import save_table

_OUT = T.StructType([
    T.StructField("kind", T.StringType()),    # 'state' or 'error'
    T.StructField("key", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
])


# Arguments each command needs; without them it is malformed and skipped.
_NEEDS = {"lpush": ("value",), "rpush": ("value",), "lset": ("a", "value"),
          "lrem": ("a", "value"), "ltrim": ("a", "b")}


def resolve(index: int, n: int) -> int:
    """A possibly negative index as a position in a list of length ``n``."""
    return index + n if index < 0 else index


class _ListFold:
    def __init__(self, entity: tuple):
        self.key = entity[0]
        self.items: deque = deque()
        self.last = None

    def step(self, cmd: dict):
        if self.last is None:
            self.last = cmd["last_segment"]
        op, items = cmd["op"], self.items
        if op == "lpush":
            items.appendleft(cmd["value"])
        elif op == "rpush":
            items.append(cmd["value"])
        elif op == "lpop":
            if items:
                items.popleft()
        elif op == "rpop":
            if items:
                items.pop()
        elif op == "lset":
            i = resolve(cmd["a"], len(items))
            if not 0 <= i < len(items):
                return [{"kind": "error", "key": self.key, "seq": cmd["seq"], "op": op}]
            items[i] = cmd["value"]
        elif op == "lrem":
            self.items = _remove(items, cmd["value"], cmd["a"])
        elif op == "ltrim":
            n = len(items)
            lo = max(resolve(cmd["a"], n), 0)
            hi = min(resolve(cmd["b"], n), n - 1)
            self.items = deque(list(items)[lo:hi + 1]) if lo <= hi else deque()
        return ()

    def finish(self):
        if not self.last:
            return ()
        return [{"kind": "state", "key": self.key, "pos": i, "value": v}
                for i, v in enumerate(self.items)]


def _remove(items: deque, value, count: int) -> deque:
    """Remove ``count`` matches from the head (all if 0, from the tail if negative)."""
    seq = list(items)
    if count < 0:
        seq.reverse()
    limit = abs(count) if count else len(seq)
    kept, removed = [], 0
    for v in seq:
        if v == value and removed < limit:
            removed += 1
        else:
            kept.append(v)
    if count < 0:
        kept.reverse()
    return deque(kept)


_FIRST = -(1 << 63)
_ENDLESS = 1 << 62


class _LengthEffect:
    """How a stretch changes a list's length n: to n + shift, but no less than low and no more than high."""

    def __init__(self, entity: tuple):
        self.entity = entity
        self.shift, self.low, self.high = 0, 0, _ENDLESS

    def step(self, cmd: dict):
        op, a, b, high = cmd["op"], cmd["a"], cmd["b"], _ENDLESS
        if op == "ltrim":
            shift = b + 1 if a < 0 else b + 1 - a if b < 0 else -a
            if (a < 0) == (b < 0):
                high = max(0, b + 1 - a)
        else:
            shift = {"lpush": 1, "rpush": 1, "lpop": -1, "rpop": -1}.get(op, 0)
        self.shift += shift
        self.low, self.high = (min(high, max(0, n + shift)) for n in (self.low, self.high))
        return ()

    def finish(self):
        key, segment, stretch = self.entity
        return [{"key": key, "segment": segment, "stretch": stretch,
                 "shift": self.shift, "low": self.low, "high": self.high}]


class _Lengths:
    """The length that each stretch of a list starts with."""

    def __init__(self, entity: tuple):
        self.length = 0

    def step(self, effect: dict):
        start, self.length = self.length, min(effect["high"], max(effect["low"], self.length + effect["shift"]))
        return [{**effect, "start": start}]

    def finish(self):
        return ()


class _Writes:
    """The places that a stretch writes, counted from the head that it starts with, and where it ends."""

    def __init__(self, entity: tuple):
        self.names = dict(zip(("key", "segment", "stretch"), entity))
        self.head, self.tail = 0, None

    def step(self, cmd: dict):
        if self.tail is None:
            self.tail, self.names["final"] = cmd["start"], cmd["last_segment"]
        op, place, length = cmd["op"], None, self.tail - self.head
        if op == "lpush":
            self.head = place = self.head - 1
        elif op == "rpush":
            place, self.tail = self.tail, self.tail + 1
        elif op == "lpop":
            self.head += length > 0
        elif op == "rpop":
            self.tail -= length > 0
        elif op == "lset":
            index = resolve(cmd["a"], length)
            if not 0 <= index < length:
                return [{**self.names, "kind": "error", "seq": cmd["seq"], "op": op}]
            place = self.head + index
        elif op == "ltrim":
            first, last = max(resolve(cmd["a"], length), 0), min(resolve(cmd["b"], length), length - 1)
            self.head, self.tail = self.head + first, self.head + max(first, last + 1)
        return () if place is None else [
            {**self.names, "kind": "write", "seq": cmd["seq"], "place": place, "value": cmd["value"]}]

    def finish(self):
        return [{**self.names, "kind": "end", "place": self.head, "length": self.tail - self.head}]


_PART = ["key", "segment", "stretch"]


def _schema(columns: str) -> T.StructType:
    """A schema from "name type" pairs, without a session."""
    schema = T.StructType()
    for column in columns.split(", "):
        schema.add(*column.split())
    return schema


_EFFECT = _schema("key string, segment long, stretch long, shift long, low long, high long")
_LENGTH = _schema("key string, segment long, stretch long, start long")
_WRITTEN = _schema("kind string, key string, segment long, stretch long, place long, length long, "
                   "value string, seq long, op string, final boolean")


def _by_places(cmds: DataFrame, carry: bool) -> DataFrame:
    """Final elements and failed commands of lists without removals."""
    if carry:
        effects = replay(cmds, _PART, _LengthEffect, _EFFECT)
        cmds = cmds.join(replay(effects, ["key", "segment"], _Lengths, _LENGTH, order="stretch"), _PART)
    else:
        cmds = cmds.withColumn("start", F.lit(0).cast("long"))
    written = save_table(replay(cmds, _PART, _Writes, _WRITTEN), "list-writes")
    stretches = Window.partitionBy("key").orderBy("stretch")
    ends = written.where("kind = 'end' and final").select(
        "key", "stretch", F.coalesce(F.sum("place").over(stretches.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("from"), "place", "length")
    window = ends.groupBy("key").agg(F.max_by(F.struct((F.col("from") + F.col("place")).alias("head"), "length"), "stretch")
                                     .alias("list")).select("key", "list.*")
    elements = (written.where("kind = 'write' and final").join(ends.select("key", "stretch", "from"), ["key", "stretch"])
                .groupBy("key", (F.col("from") + F.col("place")).alias("place")).agg(F.max_by("value", "seq").alias("value"))
                .join(window, "key").withColumn("pos", F.col("place") - F.col("head"))
                .where("pos >= 0 and pos < length"))
    nothing = F.lit(None)
    return (elements.select(F.lit("state").alias("kind"), "key", "pos", "value", nothing.cast("long").alias("seq"),
                            nothing.cast("string").alias("op"))
            .union(written.where("kind = 'error'").select(
                "kind", "key", nothing.cast("long"), nothing.cast("string"), "seq", "op")))


def list_replay(ops: DataFrame) -> DataFrame:
    """Final elements (kind 'state') and failed lset commands (kind 'error') in one pass.

    An ``ltrim a b`` with ``0 <= b < a`` empties the list whatever its length, so the commands after it do
    not depend on those before, and each segment between such trims stands alone. Only the last one of a
    key reports final elements.
    """
    lacks = F.lit(False)
    for op, needs in _NEEDS.items():
        for name in needs:
            lacks |= (F.col("op") == op) & F.col(name).isNull()
    cmds = ops.select("seq", "op", "key", "value", "a", "b").where(~lacks)
    carry = log_end(cmds)[1]
    empties = (F.col("op") == "ltrim") & (F.col("a") >= 0) & (F.col("b") >= 0) & (F.col("b") < F.col("a"))
    cut = F.when(empties, F.col("seq"))
    cmds = earlier(cmds, ["key"], {"segment": ("last", cut)}, carry).withColumn(
        "segment", F.coalesce(cut, "segment", F.lit(_FIRST)))
    # A trim from a negative to a positive index can leave less of a longer list.
    shifts = (F.col("op") == "lrem") | ((F.col("op") == "ltrim") & (F.col("a") < 0) & (F.col("b") >= 0))
    kinds = cmds.groupBy("key", "segment").agg(F.bool_or(shifts).alias("ordered"))
    last = kinds.groupBy("key").agg(F.max("segment").alias("last"))
    kinds = kinds.join(last, "key").select("key", "segment", "ordered", (F.col("segment") == F.col("last"))
                                           .alias("last_segment"))
    cmds = save_table(cmds.join(kinds, ["key", "segment"]).withColumn("stretch", F.expr(f"seq div {timeline.STRETCH}")),
                      "list-commands")
    return (replay(cmds.where("ordered"), ["key", "segment"], _ListFold, _OUT)
            .unionByName(_by_places(cmds.where("not ordered"), carry)))


def list_state(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("kind") == "state").select("key", "pos", "value")


def list_errors(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("kind") == "error").select("seq", "op", "key")


def list_lengths(lists: DataFrame, keys: DataFrame) -> DataFrame:
    """Length of each requested list, 0 when it does not exist."""
    lengths = lists.groupBy("key").agg(F.count(F.lit(1)).alias("length"))
    return (keys.join(lengths, "key", "left")
            .select("key", F.coalesce(F.col("length"), F.lit(0).cast("long")).alias("length")))


def list_range(lists: DataFrame, start: int, stop: int) -> DataFrame:
    """Elements at indexes ``start..stop`` inclusive (negative counts from the end).

    Each list's length comes from an aggregate joined back, so no list is gathered whole.
    """
    n = lists.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    lo = F.lit(start) + F.when(F.lit(start) < 0, F.col("_n")).otherwise(0)
    hi = F.lit(stop) + F.when(F.lit(stop) < 0, F.col("_n")).otherwise(0)
    return (lists.join(n, "key").where(F.col("pos").between(lo, hi))
            .select("key", "pos", "value"))


def list_sorted(lists: DataFrame, alpha: bool = True, descending: bool = False,
                offset: int = 0, count: int | None = None) -> DataFrame:
    """Each list's elements sorted, duplicates kept, with their sorted positions.

    ``alpha`` sorts by the bytes of the text; otherwise by numeric value (elements that are
    not numbers sort last). ``descending`` flips the order; ``offset`` and ``count`` keep a
    page of the sorted list (positions stay those of the whole sorted list).
    """
    sort_key = F.col("value") if alpha else F.col("value").try_cast("double")
    order = [sort_key.desc_nulls_last() if descending else sort_key.asc_nulls_last(), F.col("value")]
    ranked = positions_within(lists.select("key", "value"), ["key"], order, "pos")
    if offset or count is not None:
        last = None if count is None else offset + count - 1
        ranked = ranked.where((F.col("pos") >= offset) & (F.lit(True) if last is None else F.col("pos") <= last))
    return ranked.select("key", "pos", "value")
