"""Click reports over parsed, de-duplicated records or clean clicks.

Every aggregate here is a plain ``groupBy`` so Spark combines map-side before the shuffle: a
hot day, category or client address costs one partial row per task, not one row per click.
Leaderboards filter ``row_number() <= k`` so Spark inserts a partial top-k
(``WindowGroupLimit``) before the exchange and a hot group ships at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.logline import decode_query_text

CATEGORY_KEY = ["day", "category_id"]
REFERRER_KEY = ["day", "host", "category_id"]


def _clicks(condition: Column | None = None, lines: str | None = None) -> Column:
    """Number of clean clicks in a group (rows of other outcomes count 0).

    ``lines`` names a column that says how many clicks a row stands for.
    """
    kept = F.col("outcome_code") == 0
    kept = kept if condition is None else kept & condition
    return F.count_if(kept) if lines is None else F.sum(F.when(kept, F.col(lines)))


def daily_category_clicks(rows: DataFrame, by: list[str] | None = None, lines: str | None = None) -> DataFrame:
    """Clean clicks per (day, category_id), optionally per extra ``by`` columns too.

    ``rows`` are parsed rows with ``outcome_code``; the count is filtered after the
    aggregate, so the parse is never re-evaluated by a pushed-down predicate.
    """
    return (rows.groupBy(*(by or []), *CATEGORY_KEY).agg(_clicks(lines=lines).alias("click_count"))
            .where(F.col("click_count") > 0))


def daily_referrer_clicks(rows: DataFrame, by: list[str] | None = None, lines: str | None = None) -> DataFrame:
    """Clean clicks per (day, host, category_id) among clicks with a referrer host."""
    return (rows.groupBy(*(by or []), *REFERRER_KEY)
            .agg(_clicks(F.col("host").isNotNull(), lines).alias("click_count"))
            .where(F.col("click_count") > 0))


def both_reports(rows: DataFrame, by: list[str] | None = None, lines: str | None = None) -> DataFrame:
    """Both reports as one table: ``report`` is 'category' (host null) or 'referrer'."""
    by = by or []
    category = daily_category_clicks(rows, by, lines).select(
        *by, F.lit("category").alias("report"), "day", F.lit(None).cast("string").alias("host"),
        "category_id", "click_count")
    referrer = daily_referrer_clicks(rows, by, lines).select(
        *by, F.lit("referrer").alias("report"), "day", "host", "category_id", "click_count")
    return category.unionByName(referrer)


def hourly_category_clicks(clicks: DataFrame) -> DataFrame:
    """Clean clicks per (day, hour of the written time, category_id)."""
    return (clicks.groupBy("day", F.hour("ts").alias("hour"), "category_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def daily_status_counts(clicks: DataFrame) -> DataFrame:
    """Clean clicks per (day, category_id, status_code): error rates of content categories."""
    return (clicks.groupBy("day", "category_id", "status_code")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_per_group(df: DataFrame, group: list[str], order: list, k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (ties broken by the order itself)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_categories_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_per_group(daily, ["day"], [F.desc("click_count"), F.asc("category_id")], k)
    return ranked.select("day", "rank", "category_id", "click_count")


def top_referrers_per_day(daily_referrers: DataFrame, k: int = 5) -> DataFrame:
    """Hosts ranked per day by clicks summed over categories; ties by host bytes."""
    per_host = daily_referrers.groupBy("day", "host").agg(F.sum("click_count").alias("click_count"))
    ranked = top_per_group(per_host, ["day"], [F.desc("click_count"), F.asc("host")], k)
    return ranked.select("day", "rank", "host", "click_count")


def top_clients_per_day(clicks: DataFrame, k: int = 5) -> DataFrame:
    per_ip = clicks.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("click_count"))
    ranked = top_per_group(per_ip, ["day"], [F.desc("click_count"), F.asc("ip")], k)
    return ranked.select("day", "rank", "ip", "click_count")


def daily_unique_visitors(clicks: DataFrame) -> DataFrame:
    """Exact distinct client addresses per (day, category_id).

    Planned as two aggregates: (day, category_id, ip) de-duplicated map-side, then counted.
    """
    return (clicks.select(*CATEGORY_KEY, "ip").distinct()
            .groupBy(*CATEGORY_KEY).agg(F.count(F.lit(1)).alias("visitors")))


def approx_daily_unique_visitors(clicks: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per (day, category_id).

    Each group carries one fixed-size sketch (2^12 registers at 2% relative standard
    deviation), so memory and shuffle size do not grow with the number of visitors.
    """
    return clicks.groupBy(*CATEGORY_KEY).agg(
        F.approx_count_distinct("ip", rsd).cast("long").alias("visitors"))


def referrer_heavy_hitters(clicks: DataFrame, share: float = 0.01,
                           max_tracked: int = 10_000) -> DataFrame:
    """Referring hosts holding at least ``share`` of all referred clicks, with estimated counts.

    One pass with Spark's frequent-items sketch (``approx_top_k``): each task keeps a sketch
    of at most ``max_tracked`` items, the sketches merge, and a count is off by at most
    about ``4 / max_tracked`` of all clicks (0.04% at the default). Hosts are reported
    when their estimate reaches ``share`` minus that error, so every host with the full
    share is listed and none with much less. ``N`` (clicks with a host) is counted exactly
    in the same pass. Rows without a host are counted by the sketch as a null item and
    dropped after it.
    """
    error = 4.0 / max_tracked
    slots = int(1 / max(share - error, 1e-9)) + 2
    sketch = clicks.agg(
        F.expr(f"approx_top_k(host, {slots}, {max_tracked})").alias("top"),
        F.count("host").alias("n"))
    items = sketch.select(F.inline("top"), "n")
    return (items.where(F.col("item").isNotNull()
                        & (F.col("count") >= (F.lit(share) - F.lit(error)) * F.col("n"))
                        & (F.col("count") > 0))
            .select(F.col("item").alias("host"), F.col("count").cast("long").alias("click_count")))


def late_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks whose written day is before the UTC day the record arrived, per day pair.

    The arrival day comes from the epoch time itself, so it is the UTC day whatever the
    session time zone.
    """
    utc_date = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    arrival = F.date_format(utc_date, "yyyyMMdd")
    late = clicks.withColumn("arrival_day", arrival).where(F.col("day") < F.col("arrival_day"))
    return (late.groupBy("arrival_day", "day").agg(F.count(F.lit(1)).alias("click_count"))
            .withColumn("lag_days", F.datediff(F.to_date("arrival_day", "yyyyMMdd"),
                                               F.to_date("day", "yyyyMMdd")).cast("int")))


def recent_clicks_per_ip(clicks: DataFrame, k: int = 5) -> DataFrame:
    """The latest ``k`` clicks of every address (newest first by arrival, partition, offset)."""
    order = [F.desc("timestamp"), F.desc("partition"), F.desc("offset")]
    ranked = top_per_group(clicks, ["ip"], order, k, rank_col="rn")
    return ranked.select("ip", (F.col("rn") - 1).cast("int").alias("pos"), "partition",
                         "offset", "category_id", "day")


def visitor_return_days(clicks: DataFrame) -> DataFrame:
    """Distinct addresses by the day of their first clean click and each day on which they click."""
    days = clicks.select("ip", "day").distinct()
    first = F.min("day").over(Window.partitionBy("ip"))
    lag = F.date_diff(F.to_date("day", "yyyyMMdd"), F.to_date("first_day", "yyyyMMdd"))
    return (days.withColumn("first_day", first).groupBy("first_day", "day")
            .agg(F.count(F.lit(1)).alias("visitors"))
            .select("first_day", "day", lag.alias("lag_days"), "visitors"))


def daily_search_terms(rows: DataFrame) -> DataFrame:
    """Clean clicks per (day, category_id, term) that followed a search for ``term``.

    ``rows`` are parsed rows with ``outcome_code`` and ``search_text``. Terms are counted as written
    and decoded afterwards, once per spelling.
    """
    written = (rows.groupBy(*CATEGORY_KEY, "search_text")
               .agg(_clicks(F.col("search_text") != "").alias("clicks")).where(F.col("clicks") > 0))
    return (written.groupBy(*CATEGORY_KEY, decode_query_text(F.col("search_text")).alias("term"))
            .agg(F.sum("clicks").alias("click_count")))


def session_click_paths(clicks: DataFrame, minutes: int = 30) -> DataFrame:
    """Every click with its session's start and its place in the session.

    A click more than ``minutes`` after the address's click before it starts a session. Clicks of
    the same second follow in order of arrival time, topic, partition and offset.

    ``clicks`` should be a written table, since it is read twice. Sessions are found on the seconds in
    which an address clicks. Their number is bounded by the time covered, however busy the address.
    """
    by_time = Window.partitionBy("ip").orderBy("ts")
    pause = F.col("ts") - F.lag("ts").over(by_time) > F.make_dt_interval(mins=F.lit(minutes))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    seconds = (clicks.groupBy("ip", "ts").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("starts", F.coalesce(pause, F.lit(True)))
               .withColumn("before", F.sum("n").over(so_far) - F.col("n"))
               .select("ip", "ts", F.max(F.when(F.col("starts"), F.col("ts"))).over(so_far).alias("session_start"),
                       (F.col("before") - F.max(F.when(F.col("starts"), F.col("before"))).over(so_far)).alias("first")))
    arrival = Window.partitionBy("ip", "ts").orderBy("timestamp", "topic", "partition", "offset")
    return (clicks.withColumn("place", F.row_number().over(arrival) - 1).join(seconds, ["ip", "ts"])
            .select("ip", "session_start", (F.col("first") + F.col("place")).alias("pos"), "ts", "category_id"))
