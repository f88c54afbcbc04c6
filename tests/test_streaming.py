"""The click statistics stream: batch splits, restarts and replays give the batch totals."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

import pytest

from clickledger import streaming
from clickledger.operators import clean, reports
from clickledger.session import checkpoint_root
from clickledger.sources.tables import RECORD_SCHEMA
from clickledger.sources.topic import topic_stream
from clickledger.streaming import click_stats

# Made-up access-log lines for the test, some broken on purpose.
LINES = [
    "10.0.0.1\t2026-03-01 10:00:00\tGET www/3 HTTP/1.1\thttps://a.example/s?q=1\t200",
    "10.0.0.2\t2026-02-27 23:59:59\tGET www/3 HTTP/1.1\t-\t404",
    "10.0.0.1\t2026-03-01 11:00:00\tGET www/7/x HTTP/1.1\thttp://B.example:81/\t200",
    "10.0.0.3\t2026-03-01 12:00:00\tGET /favicon.ico HTTP/1.1\thttps://a.example/s\t200",
    "10.0.0.3\t2026-03-01 12:00:00\tGET www/2?x HTTP/1.1\thttps://a.example/s\t200",
    "10.0.0.4\t2026-03-02 09:00:00\tGET www/3 HTTP/1.1\t//c.example/p\t200",
    "broken line",
]


def _records(spark, ids):
    arrival = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(None, LINES[i % len(LINES)].encode(), "access-log", p, o, arrival) for p, o, i in ids]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.mark.parametrize("fold", [1, 2, 50])
def test_stream_restart_and_duplicates_match_batch(spark, monkeypatch, fold):
    monkeypatch.setattr(click_stats, "FOLD", fold)
    base = os.path.join(checkpoint_root(spark), f"test-stream-{uuid.uuid4().hex}")
    source, store, ckpt = (os.path.join(base, n) for n in ("source", "store", "ckpt"))
    ids = [(p, o, p * 3 + o) for p in range(2) for o in range(7)]
    first, second = ids[:8], ids[8:] + ids[2:4]      # a replayed fetch repeats two records
    _records(spark, first).repartition(3).write.mode("append").parquet(source)
    q = streaming.start_click_stats(topic_stream(spark, path=source, max_files_per_trigger=1),
                                    store, ckpt, trigger={"availableNow": True})
    q.awaitTermination()
    _records(spark, second).repartition(2).write.mode("append").parquet(source)
    q = streaming.start_click_stats(topic_stream(spark, path=source, max_files_per_trigger=1),
                                    store, ckpt, trigger={"availableNow": True})
    q.awaitTermination()

    empty_cat = spark.createDataFrame([], "day string, category_id int, click_count bigint")
    empty_ref = spark.createDataFrame([], "day string, host string, category_id int, click_count bigint")
    got = {tuple(r[:4]): r.click_count
           for r in streaming.click_store_totals(spark, store, empty_cat, empty_ref).collect()}
    clicks = _records(spark, ids)
    expected = {tuple(r[:4]): r.click_count
                for r in reports.both_reports(clean.distinct_records(
                    clean.parse_records(clicks), reports.REFERRER_KEY)).collect()}
    assert got == expected
    assert got[("category", "20260227", None, 3)] >= 1
    assert len(os.listdir(os.path.join(store.removeprefix("file:"), "recent"))) <= 2 * fold
    rejected = {r.line for r in streaming.rejected_lines(spark, store).collect()}
    assert rejected == {LINES[4], LINES[6]}
    deltas = streaming.microbatch_deltas(spark, store).collect()
    assert len({r.batch_id for r in deltas}) >= 4
    assert sum(r.click_count for r in deltas) == sum(expected.values())
    previews = streaming.preview_rows(spark, store).groupBy("batch_id").count().collect()
    assert all(r["count"] <= 10 for r in previews)


@pytest.mark.parametrize("line", [3, 6])
def test_stream_starts_without_clean_clicks(spark, line):
    """A first batch of only a site asset (3) or only a reject (6) commits, and a restart goes on."""
    base = os.path.join(checkpoint_root(spark), f"test-stream-{uuid.uuid4().hex}")
    source, store, ckpt = (os.path.join(base, n) for n in ("source", "store", "ckpt"))
    for ids in ([(0, 5, line)], [(0, 5, line), (0, 6, 0), (0, 4, 1)], [(0, 4, 1), (0, 6, 0)]):
        _records(spark, ids).coalesce(1).write.mode("append").parquet(source)
        streaming.start_click_stats(topic_stream(spark, path=source), store, ckpt,
                                    trigger={"availableNow": True}).awaitTermination()
    counted = streaming.microbatch_deltas(spark, store).where("report = 'category'").collect()
    assert {(r.batch_id, r.day, r.click_count) for r in counted} == {(1, "20260301", 1), (1, "20260227", 1)}
    assert streaming.preview_rows(spark, store).count() == 2


def test_batch_tasks_follow_the_cores(spark):
    """Many shuffle partitions don't split a small batch into as many tasks and files."""
    base = os.path.join(checkpoint_root(spark), f"test-stream-{uuid.uuid4().hex}")
    source, store, ckpt = (os.path.join(base, n) for n in ("source", "store", "ckpt"))
    _records(spark, [(0, o, 6) for o in range(600)]).coalesce(1).write.parquet(source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        streaming.start_click_stats(topic_stream(spark, path=source), store, ckpt,
                                    trigger={"availableNow": True}).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert streaming.rejected_lines(spark, store).count() == 600
    files = os.listdir(os.path.join(store.removeprefix("file:"), "recent", "slot=0"))
    most = click_stats.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert len([f for f in files if f.endswith(".parquet")]) <= most + 5


def test_batch_computes_its_outputs_once(spark, monkeypatch):
    """The batch is cached before its tables are written; writing neither seeks the preview again nor regroups clicks."""
    base = os.path.join(checkpoint_root(spark), f"test-stream-{uuid.uuid4().hex}")
    source, store, ckpt = (os.path.join(base, n) for n in ("source", "store", "ckpt"))
    _records(spark, [(0, o, o) for o in range(7)]).coalesce(1).write.parquet(source)
    plans, replace = {}, click_stats._replace

    def noted(table, path):
        plans[path.split("/")[-2]] = table._jdf.queryExecution().executedPlan().toString()
        replace(table, path)

    monkeypatch.setattr(click_stats, "_replace", noted)
    streaming.start_click_stats(topic_stream(spark, path=source), store, ckpt,
                                trigger={"availableNow": True}).awaitTermination()
    cached = r"InMemoryRelation[^\n]*\n[^\n]*AdaptiveSparkPlan isFinalPlan=(\w+)"
    for name in ("recent", "ranges"):
        assert set(re.findall(cached, plans[name])) == {"true"}
    assert "TakeOrdered" not in plans["recent"]
    assert len(re.findall(r"hashpartitioning\((?:outcome_code|day)#", plans["recent"])) == 2


def test_preview_keeps_odd_clicks_as_they_are(spark):
    """Missing hosts, copies, empty records and hours that the session's time zone skips stay as written."""
    base = os.path.join(checkpoint_root(spark), f"test-stream-{uuid.uuid4().hex}")
    source, store, ckpt = (os.path.join(base, n) for n in ("source", "store", "ckpt"))
    arrival = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    # Made up for the test; New York has no 02:30 on this day.
    skipped = b"10.0.0.9\t2026-03-08 02:30:00\tGET www/4 HTTP/1.1\t-\t200"
    odd = spark.createDataFrame([(None, value, "access-log", 1, o, arrival)
                                 for o, value in ((0, skipped), (0, skipped), (1, None), (2, b""))], RECORD_SCHEMA)
    _records(spark, [(0, 0, 0)]).union(odd).coalesce(1).write.parquet(source)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        streaming.start_click_stats(topic_stream(spark, path=source), store, ckpt,
                                    trigger={"availableNow": True}).awaitTermination()
        shown = streaming.preview_rows(spark, store).orderBy("partition", "offset").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r)[1:] for r in shown] == [
        (0, 0, "10.0.0.1", dt.datetime(2026, 3, 1, 10), "20260301", 3, "a.example", 200, 0),
        (1, 0, "10.0.0.9", dt.datetime(2026, 3, 8, 2, 30), "20260308", 4, None, 200, 0)]
    assert streaming.rejected_lines(spark, store).count() == 2
    counts = streaming.microbatch_deltas(spark, store).collect()
    assert {(r.report, r.day, r.host, r.category_id, r.click_count) for r in counts} == {
        ("category", "20260301", None, 3, 1), ("category", "20260308", None, 4, 1),
        ("referrer", "20260301", "a.example", 3, 1)}
