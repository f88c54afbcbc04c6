"""Click-log jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The folder holds the Parquet tables ``log_records`` (topic dump), ``log_lines`` (plain log
file), ``category_totals`` and ``referrer_totals`` (stored counters) and ``count_lookups``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.operators import clean, counters, offsets, reports
from clickledger.session import fresh_dir
from clickledger.sources.tables import read_table, save_table, table_path
from clickledger.sources.topic import publish_lines, read_records, read_text_lines


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir)


def _distinct(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct parsed records (all outcomes) carrying ``columns`` and ``outcome_code``."""
    return clean.distinct_records(clean.parse_records(_records(spark, data_dir)), columns)


def _clicks(spark: SparkSession, data_dir: str, columns: list[str],
            keep: list[str] | None = None) -> DataFrame:
    return clean.clean_clicks(_records(spark, data_dir), columns, keep)


def clean_with_quarantine(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed clean clicks and the written quarantine table, from one parse of the topic.

    The distinct parsed records are written once as a table under the shared checkpoint
    folder (which also cuts the lineage); rejects are written from it to their own
    quarantine table, and the clean clicks are read from it too.
    """
    columns = clean.CLEAN_COLUMNS + ["rejected_line", "reason"]
    rows = save_table(clean.distinct_records(clean.parse_records(_records(spark, data_dir)), columns),
                      "parsed-records")
    quarantine = save_table(
        rows.where(F.col("outcome_code") > clean.FILTERED)
        .select(*clean.RECORD_ID, F.col("rejected_line").alias("line"), "reason"), "quarantine")
    clicks = rows.where(clean.is_kept()).select(*clean.RECORD_ID, *clean.CLEAN_COLUMNS)
    return clicks, quarantine


def click_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean clicks, one per distinct record; rejects go to a quarantine table."""
    return clean_with_quarantine(spark, data_dir)[0]


def click_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table: distinct records whose line fails a check, with the first reason."""
    return save_table(clean.rejects(_records(spark, data_dir)), "quarantine")


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken offset ranges held per topic partition, with repeated records and gaps."""
    before = F.lag("last_offset").over(Window.partitionBy(*offsets.PARTITION).orderBy("first_offset"))
    return offsets.offset_ranges(_records(spark, data_dir)).select(
        *offsets.PARTITION, "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1).alias("records"), "copies",
        (F.col("first_offset") - before - 1).alias("missing_before"))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per outcome: kept, filtered (category 0) or a reject reason."""
    return clean.outcome_counts(_records(spark, data_dir))


def daily_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: clean clicks per day and content category."""
    return reports.daily_category_clicks(_distinct(spark, data_dir, reports.CATEGORY_KEY))


def daily_referrer_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks per day, referring host and category."""
    return reports.daily_referrer_clicks(_distinct(spark, data_dir, reports.REFERRER_KEY))


def hourly_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks per day, hour and content category: the flagship at finer grain."""
    return reports.hourly_category_clicks(_clicks(spark, data_dir, ["day", "ts", "category_id"]))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks per day, category and HTTP status, to watch error rates per category."""
    return reports.daily_status_counts(_clicks(spark, data_dir, ["day", "category_id", "status_code"]))


def top_categories_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked categories of each day."""
    return reports.top_categories_per_day(daily_category_clicks(spark, data_dir))


def top_referrers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five referring hosts with most clean clicks of each day."""
    return reports.top_referrers_per_day(daily_referrer_clicks(spark, data_dir))


def top_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five client addresses with most clean clicks of each day."""
    return reports.top_clients_per_day(_clicks(spark, data_dir, ["day", "ip"]))


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct client addresses per day and category."""
    return reports.daily_unique_visitors(_clicks(spark, data_dir, ["day", "category_id", "ip"]))


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct client addresses per day and category."""
    return reports.approx_daily_unique_visitors(_clicks(spark, data_dir, ["day", "category_id", "ip"]))


def approx_referrer_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referring hosts with at least 1% of all referred clean clicks."""
    return reports.referrer_heavy_hitters(_clicks(spark, data_dir, ["host"]))


def late_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks written on a day before the UTC day their record arrived."""
    return reports.late_click_counts(_clicks(spark, data_dir, ["day"], ["timestamp"]))


def recent_clicks_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest five clean clicks of every client address."""
    return reports.recent_clicks_per_ip(
        _clicks(spark, data_dir, ["ip", "category_id", "day"], ["timestamp"]))


def log_file_reports(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Both daily reports over a plain log file; every line counts, repeats included.

    ``log_path`` names a text file or a folder of them; without it the table ``log_lines`` is read.
    Rejected lines are quarantined to a folder under the shared checkpoint folder.
    """
    lines = clean.parse_lines(read_text_lines(spark, log_path or table_path(data_dir, "log_lines")))
    outcomes = save_table(clean.line_outcomes(lines), "log-file-outcomes")
    save_table(clean.line_rejects(outcomes), "log-file-rejects")
    return reports.both_reports(outcomes, lines="lines")


def log_file_backfill(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Both stored counters after the log file was loaded twice; the second load replaces the first.

    The file is one batch of the counters, under an id of its own.
    """
    store = fresh_dir(spark, "backfill")
    for _ in range(2):
        counters.save_deltas(log_file_reports(spark, data_dir, log_path), store, batch_id=0)
    return counters.store_totals(read_table(spark, data_dir, "category_totals"),
                                 read_table(spark, data_dir, "referrer_totals"), spark.read.parquet(store))


def visitor_return_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the client addresses first seen on a day, how many click on each later day."""
    return reports.visitor_return_days(_clicks(spark, data_dir, ["ip", "day"]))


def session_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that each client address visits in turn, by session."""
    clicks = save_table(_clicks(spark, data_dir, ["ip", "ts", "category_id"], ["timestamp"]), "clicks")
    return reports.session_click_paths(clicks)


def daily_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks per day, category and the term searched for before the click."""
    return reports.daily_search_terms(_distinct(spark, data_dir, [*reports.CATEGORY_KEY, "search_text"]))


def log_file_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line of the log file as a keyless message; returns the messages written.

    Without a broker the messages go to a record folder under the shared checkpoint folder.
    """
    out = fresh_dir(spark, "published")
    publish_lines(read_table(spark, data_dir, "log_lines"), path=out)
    return spark.read.parquet(out)


def _counter_sink(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    """Save one batch per topic partition (id = partition number), then batch 3 again.

    All batches are aggregated and saved in one job; the second save of batch 3 replaces
    its own partition, so it is counted once.
    """
    records = read_records(spark, data_dir)
    build = reports.daily_category_clicks if report == "category" else reports.daily_referrer_clicks
    key = reports.CATEGORY_KEY if report == "category" else reports.REFERRER_KEY
    table = fresh_dir(spark, f"{report}-deltas")

    def deltas_of(batch: DataFrame) -> DataFrame:
        rows = clean.distinct_records(clean.parse_records(batch), key)
        return build(rows.withColumn("batch_id", F.col("partition").cast("long")), by=["batch_id"])

    counters.save_deltas(deltas_of(records), table)
    counters.save_deltas(deltas_of(records.where(F.col("partition") == 3)), table)
    deltas = spark.read.parquet(table)
    return counters.counter_totals(read_table(spark, data_dir, f"{report}_totals"), deltas, key)


def category_counter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored category totals after idempotent per-batch saves of the topic's clicks."""
    return _counter_sink(spark, data_dir, "category")


def referrer_counter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored referrer totals after idempotent per-batch saves of the topic's clicks."""
    return _counter_sink(spark, data_dir, "referrer")


def click_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored counters after all clean clicks of the topic are added (batch form).

    The same totals the streaming job keeps: stored totals plus every distinct clean click.
    """
    deltas = reports.both_reports(_distinct(spark, data_dir, reports.REFERRER_KEY))
    return counters.store_totals(read_table(spark, data_dir, "category_totals"),
                                 read_table(spark, data_dir, "referrer_totals"), deltas)


def category_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested (day, category) totals from the category counter, 0 when absent."""
    requests = read_table(spark, data_dir, "count_lookups").where(F.col("host").isNull())
    store = click_store(spark, data_dir).where(F.col("report") == "category")
    return counters.lookup_counts(requests.select("lookup_id", "day", "category_id"), store,
                                  reports.CATEGORY_KEY)


def referrer_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested (day, host, category) totals from the referrer counter, 0 when absent."""
    requests = read_table(spark, data_dir, "count_lookups").where(F.col("host").isNotNull())
    store = click_store(spark, data_dir).where(F.col("report") == "referrer")
    return counters.lookup_counts(requests.select("lookup_id", "day", "host", "category_id"),
                                  store, reports.REFERRER_KEY)


def counter_key_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both counters under composed row keys for key-based readers."""
    return counters.export_row_keys(click_store(spark, data_dir))
