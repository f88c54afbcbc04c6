"""Physical plans: no Python in the click path, one shuffle per stage, pushdown and partial top-k."""

from __future__ import annotations

import contextlib
import io
import os
import re

from clickledger.plans import click_jobs as J
from clickledger.sources.topic import read_records
from clickledger.streaming.click_stats import slim_parsed


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan(spark, data_root):
    plan = _formatted(J.daily_category_clicks(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 2
    read = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert "timestamp" not in read and "key:" not in read
    assert len(re.findall(r"HashAggregate", plan)) >= 4


def test_leaderboard_keeps_partial_top_k(spark, data_root):
    plan = _formatted(J.recent_clicks_per_ip(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_lookup_filter_reaches_scan(spark, data_root):
    plan = _formatted(J.referrer_count_lookup(spark, os.path.join(data_root, "sf0.001")))
    assert re.search(r"PushedFilters: \[IsNotNull\(host\)", plan)


CLICK_JOBS = ["click_log_clean", "click_log_rejects", "reject_reason_counts", "daily_category_clicks",
              "daily_referrer_clicks", "top_categories_per_day", "top_referrers_per_day",
              "top_clients_per_day", "daily_unique_visitors", "approx_daily_unique_visitors",
              "approx_referrer_heavy_hitters", "late_click_counts", "recent_clicks_per_ip",
              "log_file_reports", "category_counter_sink", "referrer_counter_sink",
              "category_count_lookup", "referrer_count_lookup", "counter_key_export",
              "hourly_category_clicks", "daily_status_counts", "session_click_paths",
              "daily_search_terms"]


def test_no_filter_reevaluates_the_parse(spark, data_root):
    """Every filter sits above the parse; none is pushed into it (which would split lines again)."""
    for name in CLICK_JOBS:
        plan = _formatted(getattr(J, name)(spark, os.path.join(data_root, "sf0.001")))
        pushed = [l for l in plan.splitlines()
                  if l.lstrip().startswith("Condition") and ("split(" in l or "regexp" in l)]
        assert not pushed, name


def test_stream_parse_is_compiled(spark, small_dir):
    """The JVM never compiles a method of more than 8000 bytes, and interpreted parsing is slow."""
    plan = slim_parsed(read_records(spark, small_dir))._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    assert stages.size() and all(stages.apply(i)._3().maxMethodCodeSize() <= 8000 for i in range(stages.size()))
