"""Keyed stores: worked cases, and every replay against the whole-log model on the odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickledger.operators.keyed import cells, lists, scores, sets
from clickledger.operators.keyed.common import glob_to_regex
from clickledger.plans import store_jobs as S
from tests import brute_stores as B

TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _load(odd_dir, table):
    rows = pq.read_table(os.path.join(odd_dir, f"{table}.parquet")).to_pylist()
    for r in rows:
        r["ts_us"] = round(r["ts"].timestamp() * 1e6) if r["ts"] else None
    return rows


def _micros(t):
    return None if t is None else round(t.timestamp() * 1e6)


# ---- worked cases -------------------------------------------------------------------

def test_cells_delete_whole_family_and_scan_in_byte_order(spark):
    ops = spark.createDataFrame([
        (1, TS, "put", "1001", "info1", "name", "a"), (2, TS, "put", "1001", "info2", "age", "3"),
        (3, TS, "put", "1002", "info1", "name", "b"), (4, TS, "put", "1002", "info2", "age", "4"),
        (5, TS, "put", "1000", "info1", "name", "c"), (6, TS, "put", "999", "info1", "name", "d"),
        (7, TS, "put", "1002", "info1", "city", "e"), (8, TS, "delete", "1002", "info1", "x", None),
    ], "seq long, ts timestamp, op string, row_key string, family string, qualifier string, value string")
    state = cells.cell_state(ops)
    scan = [(r.pos, r.row_key, r.qualifier) for r in cells.cell_range_scan(state, "1001").collect()]
    assert sorted(scan) == [(0, "1001", "name"), (1, "1001", "age"), (2, "1002", "age"), (3, "999", "name")]


def _score_ops(spark, rows):
    return spark.createDataFrame([(i, TS) + r for i, r in enumerate(rows)],
                                 "seq long, ts timestamp, op string, key string, member string, score double")


def test_ranks_ties_and_absent_members(spark):
    ops = _score_ops(spark, [("zadd", "k", "a", 1.0), ("zadd", "k", "b", 2.0), ("zadd", "k", "c", 2.0),
                             ("zadd", "k", "d", 3.0), ("zincrby", "k", "e", 1.0), ("zrem", "k", "e", None)])
    state = scores.score_state(ops)
    pairs = spark.createDataFrame([("k", "c"), ("k", "z")], "key string, member string")
    ranks = {r.member: (r.rank, r.rev_rank) for r in scores.score_rank(state, pairs).collect()}
    assert ranks == {"c": (2, 1), "z": (None, None)}
    assert {r.member: r.score for r in scores.score_lookup(state, pairs).collect()} == {"c": 2.0, "z": 0.0}
    top = [r.member for r in scores.score_top(state, 2).orderBy("pos").collect()]
    assert top == ["d", "c"]


def test_set_algebra(spark):
    rows = [("sadd", "A", m, None) for m in "abc"] + [("sadd", "B", m, None) for m in "bcd"]
    ops = spark.createDataFrame([(i, TS) + r for i, r in enumerate(rows)],
                                "seq long, ts timestamp, op string, key string, member string, target string")
    state = sets.set_state(ops)
    union = {r.member for r in sets.set_union(state, F.col("key").isin("A", "B")).collect()}
    inter = {(r.key, r.member) for r in sets.set_intersect_with(state, "B").collect()}
    diff = {(r.key, r.member) for r in sets.set_difference_with(state, "B").collect()}
    assert union == set("abcd") and inter == {("A", "b"), ("A", "c")} and diff == {("A", "a")}
    popped = sets.sample_pop(state, 7).groupBy("key").agg(F.count_if("popped").alias("n")).collect()
    assert {r.n for r in popped} == {1}


def test_list_pushes_slices_and_removals(spark):
    def run(rows):
        ops = spark.createDataFrame([(i, TS, op, "k", v, a, b) for i, (op, v, a, b) in enumerate(rows)],
                                    "seq long, ts timestamp, op string, key string, value string, a long, b long")
        return lists.list_state(lists.list_replay(ops))

    pushed = run([("rpush", "m", None, None), ("lpush", "a", None, None),
                  ("rpush", "b", None, None), ("lpush", "c", None, None)])
    assert [r.value for r in pushed.orderBy("pos").collect()] == ["c", "a", "m", "b"]
    base = [("rpush", v, None, None) for v in "abaca"]
    assert [r.value for r in lists.list_range(run(base), -2, -1).orderBy("pos").collect()] == ["c", "a"]
    assert [r.value for r in lists.list_range(run(base), -99, 1).orderBy("pos").collect()] == ["a", "b"]
    assert lists.list_range(run(base), 3, 1).count() == 0
    for count, expected in ((2, "bca"), (-2, "abc"), (0, "bc")):
        got = run(base + [("lrem", "a", count, None)]).orderBy("pos").collect()
        assert "".join(r.value for r in got) == expected


def _value_ops(spark, rows):
    return spark.createDataFrame(
        [(i, TS + dt.timedelta(seconds=t), op, k, v, a, tg) for i, (t, op, k, v, a, tg) in enumerate(rows)],
        "seq long, ts timestamp, op string, key string, value string, amount long, target string")


def test_glob_patterns():
    import re
    rx = re.compile(glob_to_regex("sess:*[05]").replace("\\z", "\\Z"))
    assert rx.match("sess:10") and rx.match("sess:5") and not rx.match("sess:1") and not rx.match("xsess:5")


# ---- whole-log models ---------------------------------------------------------------

def test_cell_state_model(spark, odd_dir):
    expected = B.cells(_load(odd_dir, "cell_ops"))
    got = {(r.row_key, r.family, r.qualifier): (r.value, r.seq) for r in S.cell_state(spark, odd_dir).collect()}
    assert got == expected


def test_set_state_model(spark, odd_dir):
    expected = B.sets(_load(odd_dir, "set_ops"))
    got = {}
    for r in S.set_state(spark, odd_dir).collect():
        got.setdefault(r.key, set()).add(r.member)
    assert got == expected


def test_score_state_model(spark, odd_dir):
    expected = B.scores(_load(odd_dir, "score_ops"))
    assert {(r.key, r.member): r.score for r in S.score_state(spark, odd_dir).collect()} == expected


def test_score_rank_model(spark, odd_dir):
    state = B.scores(_load(odd_dir, "score_ops"))
    boards = {}
    for (k, m), s in state.items():
        boards.setdefault(k, []).append((s, m.encode(), m))
    ranks = {}
    for k, xs in boards.items():
        xs.sort()
        for i, (_, _, m) in enumerate(xs):
            ranks[(k, m)] = (i, len(xs) - 1 - i)
    got = {(r.key, r.member): (r.rank, r.rev_rank) for r in S.score_rank(spark, odd_dir).collect()
           if r.rank is not None}
    assert got == ranks


def test_attr_state_model(spark, odd_dir):
    expected, errors = B.attrs(_load(odd_dir, "attr_ops"))
    assert {(r.key, r.field): r.value for r in S.attr_state(spark, odd_dir).collect()} == expected


def test_list_state_model(spark, odd_dir):
    expected, _ = B.lists(_load(odd_dir, "list_ops"))
    got = {}
    for r in S.list_state(spark, odd_dir).orderBy("key", "pos").collect():
        got.setdefault(r.key, []).append(r.value)
    assert got == expected
    sorted_got = {}
    for r in S.member_sort(spark, odd_dir).orderBy("key", "pos").collect():
        sorted_got.setdefault(r.key, []).append(r.value)
    assert sorted_got == {k: sorted(v, key=lambda s: s.encode()) for k, v in expected.items()}


def test_value_replay_model(spark, odd_dir):
    ops = _load(odd_dir, "value_ops")
    as_of = S.PERIOD_END
    live, prev, totals, errors, expired = B.values(ops, _micros(as_of))
    got = {r.key: (bytes(r.value), _micros(r.expires_at)) for r in S.value_state(spark, odd_dir).collect()}
    assert got == live
    assert {r.seq: (None if r.previous is None else bytes(r.previous))
            for r in S.value_previous(spark, odd_dir).collect()} == prev
    assert {r.seq: r.value_after for r in S.value_running_total(spark, odd_dir).collect()} == totals
    assert sorted((r.key, _micros(r.expired_at)) for r in S.key_expire_sweep(spark, odd_dir).collect()) \
        == sorted(expired)
    errs = S.store_command_errors(spark, odd_dir).where(F.col("store") == "value").collect()
    assert sorted(r.seq for r in errs) == sorted(errors)


def test_general_rank_ranges_and_trims(spark):
    ops = _score_ops(spark, [("zadd", "k", "a", 1.0), ("zadd", "k", "b", 2.0), ("zadd", "k", "c", 2.0),
                             ("zadd", "k", "d", 3.0)])
    state = scores.score_state(ops)

    def members(df):
        return [r.member for r in df.orderBy("pos").collect()]
    assert members(scores.score_rank_range(state, 0, 1, reverse=True)) == ["d", "c"]
    assert members(scores.score_rank_range(state, -2, -1)) == ["c", "d"]
    assert members(scores.score_rank_range(state, -1, -1, reverse=True)) == ["a"]
    assert members(scores.score_rank_range(state, 3, 1)) == []
    assert {r.member for r in scores.score_remove_rank_range(state, 0, 1).collect()} == {"c", "d"}
    assert {r.member for r in scores.score_remove_score_range(state, 2.0, 2.0).collect()} == {"a", "d"}


def test_list_sort_options(spark):
    rows = [("k", i, v) for i, v in enumerate(["10", "9", "x", "2"])]
    lst = spark.createDataFrame(rows, "key string, pos long, value string")

    def values_of(df):
        return [r.value for r in df.orderBy("pos").collect()]
    assert values_of(lists.list_sorted(lst)) == ["10", "2", "9", "x"]
    assert values_of(lists.list_sorted(lst, alpha=False)) == ["2", "9", "10", "x"]
    assert values_of(lists.list_sorted(lst, alpha=False, descending=True)) == ["10", "9", "2", "x"]
    assert values_of(lists.list_sorted(lst, alpha=False, offset=1, count=2)) == ["9", "10"]


def test_set_move_audit_model(spark, odd_dir):
    ops = sorted(_load(odd_dir, "set_ops"), key=lambda r: r["seq"])
    state, expected = {}, {}
    for c in ops:
        k, m = c["key"], c["member"]
        if c["op"] == "sadd":
            state.setdefault(k, set()).add(m)
        elif c["op"] == "srem":
            state.get(k, set()).discard(m)
        elif c["op"] == "smove":
            moved = m in state.get(k, set()) and c["target"] not in (k, None)
            expected[c["seq"]] = moved
            if moved:
                state[k].discard(m)
                state.setdefault(c["target"], set()).add(m)
    got = {r.seq: r.moved for r in S.set_move_audit(spark, odd_dir).collect()}
    assert got == expected


def test_long_chain_of_set_moves(spark, monkeypatch):
    """A member handed on 3,000 times takes rounds in the order of the logarithm of that."""
    moves = [(0, "sadd", "s0", "m", None)] + [(i, "smove", f"s{i - 1}", "m", f"s{i}") for i in range(1, 3_001)]
    moves += [(5_000 + i, "smove", f"t{i}", "n", f"t{i + 1}") for i in range(50)]
    frame = type(spark.range(1))
    rounds, checkpoint = [], frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, eager=True: rounds.append(1) or checkpoint(self, eager))
    ops = spark.createDataFrame(moves, "seq long, op string, key string, member string, target string")
    assert [tuple(r) for r in sets.set_state(ops).collect()] == [("s3000", "m")]
    assert len(rounds) < 20
