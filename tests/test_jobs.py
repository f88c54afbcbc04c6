"""Registered jobs on the small odd tables, against plain-Python results from the stores' states."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest

from clickledger.plans import click_jobs, store_jobs
from clickledger.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sets(spark, odd_dir):
    members = collections.defaultdict(set)
    for key, member in rows(store_jobs.set_state(spark, odd_dir)):
        members[key].add(member)
    return members


def flat(sets):
    return sorted((k, m) for k, members in sets.items() for m in members)


def test_set_reads(spark, odd_dir, sets):
    every = sets["uv:all"]
    others = {k: v for k, v in sets.items() if k != "uv:all"}
    assert rows(store_jobs.set_intersect(spark, odd_dir)) == flat({k: v & every for k, v in others.items()})
    assert rows(store_jobs.set_difference(spark, odd_dir)) == flat({k: v - every for k, v in others.items()})
    march = set().union(every, *(v for k, v in sets.items() if k.startswith("uv:20260301:")))
    assert rows(store_jobs.set_union(spark, odd_dir)) == sorted((m,) for m in march)
    assert all(size == len(sets.get(k, ())) for k, size in rows(store_jobs.set_members(spark, odd_dir)))
    assert all(held == (m in sets.get(k, ())) for k, m, held in rows(store_jobs.set_contains(spark, odd_dir)))


def test_set_stores(spark, odd_dir, sets):
    every = sets["uv:all"]
    others = {k: v for k, v in sets.items() if k != "uv:all"}
    assert rows(store_jobs.set_intersect_store(spark, odd_dir)) == flat({f"both:{k}": v & every for k, v in others.items()})
    assert rows(store_jobs.set_difference_store(spark, odd_dir)) == flat({f"only:{k}": v - every for k, v in others.items()})
    days = {f"uv:{d}": set().union(*(v for k, v in sets.items() if k.startswith(f"uv:{d}:"))) for d in store_jobs.PERIOD_DAYS}
    kept = {k: v for k, v in sets.items() if k not in days}
    assert rows(store_jobs.set_union_store(spark, odd_dir)) == flat(kept | days)
    assert rows(store_jobs.everyday_visitors(spark, odd_dir)) == sorted((m,) for m in set.intersection(*days.values()))


def test_single_category_visitors(spark, odd_dir, sets):
    daily = {k: (re.match(r"uv:(\d{8}):.", k)[1], v) for k, v in sets.items() if re.match(r"uv:\d{8}:.", k)}
    expected = {k: v - set().union(*(w for other, (e, w) in daily.items() if other != k and e == d))
                for k, (d, v) in daily.items()}
    assert rows(store_jobs.single_category_visitors(spark, odd_dir)) == flat(expected)


def test_set_draw(spark, odd_dir, sets):
    drawn = rows(store_jobs.set_sample_pop(spark, odd_dir))
    assert [r[:2] for r in drawn] == flat(sets)
    assert collections.Counter(k for k, _, popped in drawn if popped) == dict.fromkeys([k for k in sets if sets[k]], 1)


def test_score_retention(spark, odd_dir):
    scores = rows(store_jobs.score_state(spark, odd_dir))
    assert rows(store_jobs.score_trim_by_score(spark, odd_dir)) == [r for r in scores if not 10 <= r[2] <= 20]
    old = re.compile(r"top:cat:(\d{8}):")
    kept = [r for r in scores if not (m := old.match(r[0])) or m[1] >= "20260308"]
    assert rows(store_jobs.board_retention(spark, odd_dir)) == kept


def test_entity_retention(spark, odd_dir):
    last = collections.defaultdict(lambda: dt.datetime.min)
    for r in read_table(spark, odd_dir, "attr_ops").selectExpr("key", "cast(ts as timestamp_ntz) ts").collect():
        last[r.key] = max(last[r.key], r.ts)
    kept = [r for r in rows(store_jobs.attr_state(spark, odd_dir)) if last[r[0]] >= dt.datetime(2026, 3, 8)]
    assert rows(store_jobs.entity_retention(spark, odd_dir)) == kept


def test_offset_ranges(spark, odd_dir):
    seen = collections.Counter((r.topic, r.partition, r.offset) for r in read_table(
        spark, odd_dir, "log_records").select("topic", "partition", "offset").collect())
    expected = []
    for topic, partition, offset in sorted(seen):
        last = expected[-1] if expected and expected[-1][:2] == [topic, partition] else None
        if last and last[3] == offset - 1:
            last[3:6] = [offset, last[4] + 1, last[5] + seen[topic, partition, offset] - 1]
        else:
            expected.append([topic, partition, offset, offset, 1, seen[topic, partition, offset] - 1,
                             offset - last[3] - 1 if last else None])
    found = sorted(click_jobs.topic_offset_ranges(spark, odd_dir).collect(), key=lambda r: r[:3])
    assert [list(r) for r in found] == expected


def test_visitor_return_days(spark, odd_dir):
    days = collections.defaultdict(set)
    for r in click_jobs.click_log_clean(spark, odd_dir).select("ip", "day").collect():
        days[r.ip].add(r.day)
    expected = collections.Counter((min(d), day) for d in days.values() for day in d)
    def date(day):
        return dt.datetime.strptime(day, "%Y%m%d")

    assert rows(click_jobs.visitor_return_days(spark, odd_dir)) == sorted(
        (a, b, (date(b) - date(a)).days, n) for (a, b), n in expected.items())


def test_backfill_counts_a_text_file_once(spark, odd_dir, tmp_path):
    lines = [r.value for r in read_table(spark, odd_dir, "log_lines").collect() if "\n" not in r.value]
    (tmp_path / "access.log").write_text("\n".join(lines) + "\n", newline="")
    new = click_jobs.log_file_reports(spark, odd_dir, str(tmp_path))
    totals = collections.Counter()
    for r in new.collect():
        totals[r.report, r.day, r.host, r.category_id] += r.click_count
    for name in ("category", "referrer"):
        for r in read_table(spark, odd_dir, f"{name}_totals").collect():
            totals[name, r.day, getattr(r, "host", None) if name == "referrer" else None, r.category_id] += r.click_count
    found = click_jobs.log_file_backfill(spark, odd_dir, str(tmp_path)).collect()
    assert {tuple(r)[:4]: r.click_count for r in found} == totals


def boards(scores):
    found = collections.defaultdict(list)
    for key, member, score in scores:
        found[key].append((score, member.encode(), member))
    return {k: [(m, s) for s, _, m in sorted(v)] for k, v in found.items()}


def test_score_reads(spark, odd_dir):
    state = rows(store_jobs.score_state(spark, odd_dir))
    by_key, score = boards(state), {r[:2]: r[2] for r in state}
    assert rows(store_jobs.score_count(spark, odd_dir)) == sorted(
        (k, len(v), sum(0 <= s <= 10 for _, s in v)) for k, v in by_key.items())
    assert rows(store_jobs.score_rank_range(spark, odd_dir)) == sorted(
        (k, i, m, s) for k, v in by_key.items() for i, (m, s) in enumerate(v[::-1][:3]))
    assert rows(store_jobs.score_value_range(spark, odd_dir)) == sorted(
        (k, i, m, s) for k, v in by_key.items() for i, (m, s) in enumerate(x for x in v if 10 <= x[1] <= 20))
    assert rows(store_jobs.score_trim(spark, odd_dir)) == sorted((k, m, s) for k, v in by_key.items() for m, s in v[2:])
    pairs = {(r.key, r.member) for r in read_table(spark, odd_dir, "score_ops").select("key", "member").collect()}
    assert rows(store_jobs.score_lookup(spark, odd_dir)) == sorted((*p, score.get(p, 0.0)) for p in pairs)


def test_list_reads(spark, odd_dir):
    lists = collections.defaultdict(list)
    for key, _, value in rows(store_jobs.list_state(spark, odd_dir)):
        lists[key].append(value)
    named = {r.key for r in read_table(spark, odd_dir, "list_ops").select("key").collect()}
    assert rows(store_jobs.seq_length(spark, odd_dir)) == sorted((k, len(lists.get(k, ()))) for k in named)
    placed = [(k, i, v, len(values)) for k, values in lists.items() for i, v in enumerate(values)]
    assert rows(store_jobs.seq_slice(spark, odd_dir)) == sorted(r[:3] for r in placed if r[1] >= r[3] - 3)
    assert rows(store_jobs.seq_trim(spark, odd_dir)) == sorted(r[:3] for r in placed if r[1] < 5)
    assert rows(store_jobs.member_sort(spark, odd_dir)) == sorted(
        (k, i, v) for k, values in lists.items() for i, v in enumerate(sorted(values, key=str.encode)))


def test_attribute_reads(spark, odd_dir):
    state = {(k, f): v for k, f, v in rows(store_jobs.attr_state(spark, odd_dir))}
    pairs = {(r.key, r.field) for r in read_table(spark, odd_dir, "attr_ops").select("key", "field").collect()}
    assert {tuple(r) for r in store_jobs.attr_lookup(spark, odd_dir).collect()} == {
        (*p, state.get(p), p in state) for p in pairs}
    entities = collections.defaultdict(dict)
    for (key, field), value in state.items():
        entities[key][field] = value
    found = {r.key: (r.attrs, r.fields, r.size) for r in store_jobs.attr_collect(spark, odd_dir).collect()}
    assert found == {k: (v, sorted(v, key=str.encode), len(v)) for k, v in entities.items()}


def test_value_reads(spark, odd_dir):
    live = {r.key: (bytes(r.value), r.left) for r in store_jobs.value_state(spark, odd_dir).selectExpr(
        "key", "value", "unix_micros(expires_at) - unix_micros(timestamp '2026-03-15') left").collect()}
    named = {k for r in read_table(spark, odd_dir, "value_ops").select("key", "target").collect() for k in r if k is not None}
    assert dict(rows(store_jobs.key_exists(spark, odd_dir))) == {k: k in live for k in named}
    assert dict(rows(store_jobs.key_ttl(spark, odd_dir))) == {
        k: -2 if k not in live else -1 if live[k][1] is None else (live[k][1] + 500_000) // 1_000_000 for k in named}
    assert rows(store_jobs.key_match(spark, odd_dir)) == sorted((k,) for k in live if re.fullmatch(r"(?s)sess:.*[05]", k))
    found = {r.key: None if r.value is None else bytes(r.value) for r in store_jobs.value_lookup(spark, odd_dir).collect()}
    assert found == {k: live.get(k, (None,))[0] for k in named}
    found = {r.key: (r.length, bytes(r.head), bytes(r.tail)) for r in store_jobs.value_slice(spark, odd_dir).collect()}
    assert found == {k: (len(v), v[:4], v[-2:]) for k, (v, _) in live.items()}


def test_cell_reads(spark, odd_dir):
    cells = [tuple(r) for r in store_jobs.cell_state(spark, odd_dir).select("row_key", "family", "qualifier", "value").collect()]
    wanted = {("info1", "name"), ("info1", "city"), ("info2", "age"), ("stats", "visits")}
    assert rows(store_jobs.cell_lookup(spark, odd_dir)) == sorted(
        c for c in cells if c[0] in {"999", "1000", "1001", "1002"} and c[1:3] in wanted)
    after = sorted((c for c in cells if c[0].encode() >= b"1001"), key=lambda c: [x.encode() for x in c[:3]])
    assert [tuple(r) for r in store_jobs.cell_range_scan(spark, odd_dir).orderBy("pos").collect()] == [
        (i, *c) for i, c in enumerate(after)]


def test_stored_counters(spark, odd_dir):
    """Totals, lookups and exported keys against the daily reports, which have tests of their own."""
    stored = {}
    for name, key in (("category", ("day", "category_id")), ("referrer", ("day", "host", "category_id"))):
        total = collections.Counter()
        report = getattr(click_jobs, f"daily_{name}_clicks")(spark, odd_dir).collect()
        for r in report + read_table(spark, odd_dir, f"{name}_totals").collect():
            total[tuple(r[k] for k in key)] += r.click_count
        stored[name] = total
        found = getattr(click_jobs, f"{name}_counter_sink")(spark, odd_dir).collect()
        assert {tuple(r[k] for k in key): r.click_count for r in found} == total
        asked = [r for r in read_table(spark, odd_dir, "count_lookups").collect() if (r.host is None) == (name == "category")]
        found = getattr(click_jobs, f"{name}_count_lookup")(spark, odd_dir).collect()
        assert {r.lookup_id: r.click_count for r in found} == {r.lookup_id: total[tuple(r[k] for k in key)] for r in asked}
    hosts = collections.Counter()
    for r in click_jobs.daily_referrer_clicks(spark, odd_dir).collect():
        hosts[r.day, r.host] += r.click_count
    best = collections.defaultdict(list)
    for (day, host), n in sorted(hosts.items(), key=lambda x: (-x[1], x[0][1].encode())):
        best[day].append((host, n))
    assert rows(click_jobs.top_referrers_per_day(spark, odd_dir)) == sorted(
        (day, i + 1, *x) for day, v in best.items() for i, x in enumerate(v[:5]))
    exported = {(r.counter, r.row_key): r.click_count for r in click_jobs.counter_key_export(spark, odd_dir).collect()}
    assert exported == {(table, "_".join(map(str, k))): n for name, table in (
        ("category", "category_clickcount"), ("referrer", "categary_search_cout")) for k, n in stored[name].items()}
