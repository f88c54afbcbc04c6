"""Line parsing rules, case by case and against the plain-Python model."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickledger.functions.logline import parse_line, referrer_host
from clickledger.operators import clean
from clickledger.sources.topic import read_records
from tests import brute

# Made-up access-log lines for the test: a base line and deliberately broken variants.
BASE = ["192.0.2.1", "2026-03-04 01:20:20", "GET www/2 HTTP/1.0", "https://a.example/s?q=x", "200"]

# (field index, replacement, expected category / reject reason / "filtered")
CASES = [
    (2, '"GET www/2 HTTP/1.0"', 2), (2, "GET www/2/clip", 2),
    (2, "GET www.site.example/3 HTTP/1.0", 3), (2, "GET www/007 HTTP/1.0", 7),
    (2, "GET www/-3 HTTP/1.0", -3), (2, "GET www/0 HTTP/1.0", "filtered"),
    (2, "GET /www/2 HTTP/1.0", "filtered"), (2, "GET WWW/2 HTTP/1.0", "filtered"),
    (2, "GET  www/2", "filtered"), (2, "GET", "bad_request"), (2, "GET ", "bad_request"),
    (2, "GET www/ HTTP/1.0", "bad_category"), (2, "GET www/2?x=1 HTTP/1.0", "bad_category"),
    (2, "GET www/2147483648 HTTP/1.0", "bad_category"),
    (1, "2026-03-04 23:59:59", 2), (1, "2026-1-2 1:2:3", 2),
    (1, "2026-03-04 23:20:20 -0800", 2), (1, "2026-03-04", "bad_time"),
    (1, "2026-02-30 01:20:20", "bad_time"), (1, "2026-03-04T01:20:20", "bad_time"),
    (1, "2026-03-04 01:20:60", "bad_time"), (1, "-", "bad_time"),
    (4, "404", 2), (4, "+200", 2), (4, " 200", "bad_status"), (4, "OK", "bad_status"),
    (4, "200\r", "bad_status"), (4, "-", "bad_status"), (4, "", "too_few_fields"),
]

HOSTS = [
    ("https://a.example/s?q=x", "a.example"), ("https://a.example/?q=x", "a.example"),
    ("http://A.example:8080/s", "A.example:8080"), ("//a.example/x", "a.example"),
    ("a.example/x/y", "x"), ("https://a.example/", None), ("https://a.example///", None),
    ("https://a.example?q=x", None), ("file:///a/b", None), ("-", None),
]


def _line(i, v):
    fields = list(BASE)
    fields[i] = v
    return "\t".join(fields)


def _outcomes(spark, lines):
    df = spark.createDataFrame([(n, l) for n, l in enumerate(lines)], "n int, line string")
    cols = parse_line(F.col("line"))
    rows = df.select("n", *[c.alias(k) for k, c in cols.items()]).orderBy("n").collect()
    out = []
    for r in rows:
        if r.reason:
            out.append(r.reason)
        elif r.category_id == 0:
            out.append("filtered")
        else:
            out.append(r.category_id)
    return out, rows


def test_field_cases(spark):
    got, _ = _outcomes(spark, [_line(i, v) for i, v, _ in CASES])
    assert got == [e for _, _, e in CASES]


def test_day_and_types(spark):
    _, rows = _outcomes(spark, [_line(1, "2026-1-2 1:2:3"), "\t".join(BASE) + "\tMozilla/5.0"])
    assert rows[0].day == "20260102" and rows[1].day == "20260304"
    assert rows[1].status_code == 200 and rows[1].ip == "192.0.2.1"


def test_whole_line_cases(spark):
    lines = ["\t".join(BASE[:4]), "\t".join(BASE) + "\t\t", "", None,
             "\t".join(BASE[:2] + ["GET www/0 HTTP/1.0", BASE[3], "OK"])]
    got, _ = _outcomes(spark, lines)
    assert got == ["too_few_fields", 2, "too_few_fields", "too_few_fields", "bad_status"]


@pytest.mark.parametrize("referrer,host", HOSTS)
def test_referrer_host(spark, referrer, host):
    df = spark.createDataFrame([(referrer,)], "r string")
    assert df.select(referrer_host(F.col("r")).alias("h")).first().h == host


def test_matches_model_on_odd_records(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "log_records.parquet")).to_pylist()
    expected = {}
    for r in rows:
        line = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        reason, f = brute.parse(line)
        key = (r["topic"], r["partition"], r["offset"])
        expected[key] = reason or ("filtered" if f["category_id"] == 0 else "kept")
    names = ("kept", "filtered") + ("too_few_fields", "bad_request", "bad_category", "bad_time",
                                    "bad_status")
    rows = clean.distinct_records(clean.parse_records(read_records(spark, odd_dir)), [])
    got = {(r.topic, r.partition, r.offset): names[r.outcome_code] for r in rows.collect()}
    assert got == expected


def test_written_time_ignores_the_session_zone(spark):
    # A wall-clock time inside a daylight-saving gap of the session zone stays as written.
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got, rows = _outcomes(spark, [_line(1, "2026-03-08 02:30:00"), _line(1, "2026-02-30 01:00:00")])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [2, "bad_time"]
    assert str(rows[0].ts) == "2026-03-08 02:30:00" and rows[0].day == "20260308"
