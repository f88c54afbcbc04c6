"""Property tests: random small command logs give the same state as the plain-Python models."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from clickledger.operators.keyed import lists, sets
from tests import brute_stores as B

TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
# More examples for a deeper search: PROPERTY_EXAMPLES=200 python -m pytest tests/test_properties.py
SETTINGS = settings(max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "12")), deadline=None, phases=[Phase.explicit, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

keys = st.sampled_from(["k1", "k2", "k3"])
members = st.sampled_from(["a", "b", "c"])
set_cmd = st.one_of(
    st.tuples(st.just("sadd"), keys, members, st.none()),
    st.tuples(st.just("srem"), keys, members, st.none()),
    st.tuples(st.just("smove"), keys, members, keys),
)
big = (1 << 63) - 3
attr_values = st.sampled_from(["1", "-2", "007", "-0", "x", "", str(big), "9", str(-big - 5), None])
attr_cmd = st.tuples(st.sampled_from(["hset", "hsetnx", "hincrby", "hdel"]),
                     st.sampled_from(["f1", "f2"]), attr_values)
list_cmd = st.tuples(st.sampled_from(["lpush", "rpush", "lpop", "rpop", "lset", "lrem", "ltrim"]),
                     st.sampled_from(["x", "y", None]), st.integers(-4, 4), st.integers(-4, 4))


@SETTINGS
@given(st.lists(set_cmd, min_size=1, max_size=25))
def test_sets_match_model(spark, cmds):
    rows = [(i, TS, op, k, m, t) for i, (op, k, m, t) in enumerate(cmds)]
    ops = spark.createDataFrame(rows, "seq long, ts timestamp, op string, key string, member string, target string")
    expected = B.sets([{"seq": i, "op": op, "key": k, "member": m, "target": t} for i, _, op, k, m, t in rows])
    got = {}
    for r in sets.set_state(ops).collect():
        got.setdefault(r.key, set()).add(r.member)
    assert got == expected


# Lists without removals take another way.
place_cmd = list_cmd.filter(lambda c: c[0] != "lrem" and not (c[0] == "ltrim" and c[2] < 0 <= c[3]))


value_cmd = st.tuples(
    st.integers(0, 40),
    st.sampled_from(["set", "setnx", "setex", "incrby", "decrby", "append", "setrange", "expire",
                     "expireat", "persist", "del", "rename", "renamenx"]),
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(["1", "-3", "x", "09", "-0", "", None]),
    st.sampled_from([0, 1, 5, 30, -2, None]),
    st.sampled_from(["a", "b", "c", None]),
)


# Keys that renames and patches never touch take another way.
counter_cmd = value_cmd.filter(lambda c: c[1] not in ("append", "setrange", "rename", "renamenx"))
