"""Whole-log sequential replays in plain Python: the models the Spark jobs are checked against.

Each model walks every command of a log in seq order over one dict, the simplest possible
reading of the store's rules, independent of how the Spark jobs partition the work.
"""

from __future__ import annotations

import re

_INT = re.compile(r"-?(?:0|[1-9][0-9]*)\Z")
LO, HI = -(1 << 63), (1 << 63) - 1


def _int(text):
    if text is None or not _INT.match(text):
        return None
    return int(text)


def cells(ops):
    state = {}
    for c in sorted(ops, key=lambda r: r["seq"]):
        if c["op"] == "put" and (c["qualifier"] is None or c["value"] is None):
            continue
        if c["op"] == "put":
            state[(c["row_key"], c["family"], c["qualifier"])] = (c["value"], c["seq"])
        else:
            for k in [k for k in state if k[0] == c["row_key"] and k[1] == c["family"]]:
                del state[k]
    return state


def sets(ops):
    state = {}
    for c in sorted(ops, key=lambda r: r["seq"]):
        k, m = c["key"], c["member"]
        if c["op"] == "sadd":
            state.setdefault(k, set()).add(m)
        elif c["op"] == "srem":
            state.get(k, set()).discard(m)
        elif c["op"] == "smove" and m in state.get(k, set()) and c["target"] not in (k, None):
            state[k].discard(m)
            state.setdefault(c["target"], set()).add(m)
    return {k: v for k, v in state.items() if v}


def scores(ops):
    state = {}
    for c in sorted(ops, key=lambda r: r["seq"]):
        p = (c["key"], c["member"])
        if c["op"] != "zrem" and c["score"] is None:
            continue
        if c["op"] == "zadd":
            state[p] = c["score"]
        elif c["op"] == "zincrby":
            state[p] = state.get(p, 0.0) + c["score"]
        else:
            state.pop(p, None)
    return state


def attrs(ops):
    state, errors = {}, []
    for c in sorted(ops, key=lambda r: r["seq"]):
        p = (c["key"], c["field"])
        if c["op"] in ("hset", "hsetnx") and c["value"] is None:
            continue
        if c["op"] == "hset":
            state[p] = c["value"]
        elif c["op"] == "hsetnx":
            state.setdefault(p, c["value"])
        elif c["op"] == "hdel":
            state.pop(p, None)
        else:
            cur = _int(state[p]) if p in state else 0
            d = _int(c["value"])
            if cur is None or d is None or not LO <= cur + d <= HI:
                errors.append(c["seq"])
            else:
                state[p] = str(cur + d)
    return state, errors


def lists(ops):
    state, errors = {}, []
    for c in sorted(ops, key=lambda r: r["seq"]):
        k, op = c["key"], c["op"]
        needs = {"lpush": "v", "rpush": "v", "lset": "av", "lrem": "av", "ltrim": "ab"}.get(op, "")
        if any(c[{"v": "value", "a": "a", "b": "b"}[x]] is None for x in needs):
            continue
        lst = state.get(k, [])
        n = len(lst)
        if op == "lpush":
            lst = [c["value"]] + lst
        elif op == "rpush":
            lst = lst + [c["value"]]
        elif op == "lpop":
            lst = lst[1:]
        elif op == "rpop":
            lst = lst[:-1]
        elif op == "lset":
            i = c["a"] + n if c["a"] < 0 else c["a"]
            if 0 <= i < n:
                lst = lst[:i] + [c["value"]] + lst[i + 1:]
            else:
                errors.append(c["seq"])
        elif op == "lrem":
            a, v = c["a"], c["value"]
            idx = [i for i, x in enumerate(lst) if x == v]
            drop = set(idx if a == 0 else idx[:a] if a > 0 else idx[a:])
            lst = [x for i, x in enumerate(lst) if i not in drop]
        elif op == "ltrim":
            a = c["a"] + n if c["a"] < 0 else c["a"]
            b = c["b"] + n if c["b"] < 0 else c["b"]
            a, b = max(a, 0), min(b, n - 1)
            lst = lst[a:b + 1] if a <= b else []
        if lst:
            state[k] = lst
        else:
            state.pop(k, None)
    return state, errors


def values(ops, as_of_us):
    """Returns (live {key: (bytes, deadline_us)}, previous, totals, errors, expired)."""
    live, prev, totals, errors, expired = {}, {}, {}, [], []
    for c in sorted(ops, key=lambda r: r["seq"]):
        ts, k, op, amt, t = c["ts_us"], c["key"], c["op"], c["amount"], c["target"]
        for x in (k, t):
            if x in live and live[x][1] is not None and live[x][1] <= ts:
                expired.append((x, live[x][1]))
                del live[x]
        cur = live.get(k)
        needs = {"set": "v", "setnx": "v", "setex": "vn", "incrby": "n", "decrby": "n",
                 "append": "v", "setrange": "vn", "expire": "n", "expireat": "n",
                 "rename": "t", "renamenx": "t"}.get(op, "")
        if any(c[{"v": "value", "n": "amount", "t": "target"}[x]] is None for x in needs):
            if op == "set":
                prev[c["seq"]] = cur[0] if cur else None
            elif op in ("incrby", "decrby"):
                totals[c["seq"]] = None
            elif op in ("rename", "renamenx") and cur is None:
                errors.append(c["seq"])
            continue
        if op == "set":
            prev[c["seq"]] = cur[0] if cur else None
            live[k] = (c["value"].encode(), None)
        elif op == "setnx":
            if cur is None:
                live[k] = (c["value"].encode(), None)
        elif op == "setex":
            live[k] = (c["value"].encode(), ts + amt * 1_000_000)
        elif op in ("incrby", "decrby"):
            v = _int(cur[0].decode("utf-8", "replace")) if cur else 0
            r = None if v is None else v + (amt if op == "incrby" else -amt)
            if r is None or not LO <= r <= HI:
                errors.append(c["seq"])
                totals[c["seq"]] = None
            else:
                live[k] = (str(r).encode(), cur[1] if cur else None)
                totals[c["seq"]] = r
        elif op == "append":
            live[k] = ((cur[0] if cur else b"") + c["value"].encode(), cur[1] if cur else None)
        elif op == "setrange":
            p = c["value"].encode()
            if p and amt >= 0:
                old = cur[0] if cur else b""
                old = old.ljust(amt, b"\x00")
                live[k] = (old[:amt] + p + old[amt + len(p):], cur[1] if cur else None)
        elif op == "expire":
            if cur and amt > 0:
                live[k] = (cur[0], ts + amt * 1_000_000)
        elif op == "expireat":
            if cur:
                if amt * 1_000_000 <= ts:
                    expired.append((k, ts))
                    del live[k]
                else:
                    live[k] = (cur[0], amt * 1_000_000)
        elif op == "persist":
            if cur:
                live[k] = (cur[0], None)
        elif op == "del":
            live.pop(k, None)
        elif op in ("rename", "renamenx"):
            if cur is None:
                errors.append(c["seq"])
            elif t != k and (op == "rename" or t not in live):
                live[t] = cur
                del live[k]
    for k in list(live):
        if live[k][1] is not None and live[k][1] <= as_of_us:
            expired.append((k, live[k][1]))
            del live[k]
    return live, prev, totals, errors, expired
