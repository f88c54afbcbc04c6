"""The click statistics stream: topic -> clean clicks -> both stored counters.

Plan of one run::

    records (Kafka or record files)
      -> parse each line (column expressions, narrow)
      -> slim rows: record id, outcome fields, the line only when rejected
      -> foreachBatch:
           drop records inside the offset ranges of earlier batches, and copies in this one
           both daily reports, rejected lines, first 10 clean clicks -> recent/slot=S
           offset ranges read so far                                 -> ranges/slot=S
           then the batch's number                                   -> commits/slot=S

A batch counts only once its number is there, in one small file. A batch replayed after a
crash overwrites its own output, so a record fetched twice counts once. There is no watermark: a late
click adds to the day written in its line, however late it arrives. What has been read is kept as offset
ranges per topic partition, which join up as gaps close, so it doesn't grow with the number of records.

Every ``FOLD`` batches the stream adds their counts to the stored totals and moves their rows to a folder
of the history. Their slots are then used again, so reading the totals lists a bounded number of files
however long the stream runs. Readers must finish within ``FOLD`` batches of starting.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators import counters, reports
from clickledger.operators.clean import FILTERED, RECORD_ID, distinct_records, is_kept, parse_records
from clickledger.operators.offsets import merge_ranges, stretch_runs, without_ranges

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10
FOLD = 50
# A batch's rows are kept in at most this many parts per core.
TASKS_PER_CORE = 4
COUNTS = "report string, day string, host string, category_id int, click_count bigint"
_RECORD = "topic string, partition int, offset bigint"
_REJECTS = f"{_RECORD}, line string, reason string"
_PREVIEW = f"{_RECORD}, ip string, ts timestamp_ntz, day string, category_id int, host string, status_code int"
# A batch's rows of all three kinds lie in one table.
_ROWS = ("kind string, report string, day string, host string, category_id int, click_count bigint, "
         f"{_RECORD}, line string, reason string, ip string, ts timestamp_ntz, status_code int")
_RANGES = "topic string, partition int, first_offset bigint, last_offset bigint, copies bigint"
_COMMIT = "batch_id bigint"


def _slot(store_dir: str, table: str, batch_id: int) -> str:
    return os.path.join(store_dir, table, f"slot={batch_id % (2 * FOLD)}")


def _totals_path(store_dir: str, folds: int) -> str:
    return os.path.join(store_dir, "totals", f"side={folds % 2}")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


SLIM_COLUMNS = ["reason", "rejected_line", "ip", "ts", "day", "category_id", "status_code", "host"]


def slim_parsed(records: DataFrame) -> DataFrame:
    """Parsed records reduced to what the counters, rejects and preview need."""
    return parse_records(records).select(*RECORD_ID, "outcome_code", *SLIM_COLUMNS)


def _fold(spark: SparkSession, store_dir: str, folds: int) -> None:
    """Add the counts of the last ``FOLD`` batches to the totals, and move their rows to the history.

    Both go to new places or such that no reader uses any more, so a fold can be repeated after a crash.
    """
    first = (folds - 1) * FOLD
    rows = _recent(spark, store_dir, first, first + FOLD - 1)
    counts = rows.where("kind = 'count'").select(_names(COUNTS))
    if folds > 1:
        counts = counts.union(spark.read.schema(COUNTS).parquet(_totals_path(store_dir, folds - 1)))
    _replace(counts.groupBy("report", "day", "host", "category_id").agg(F.sum("click_count").alias("click_count")),
             _totals_path(store_dir, folds))
    _replace(rows, os.path.join(store_dir, "history", f"fold={folds}"))


def _replace(table: DataFrame, path: str) -> None:
    table.write.mode("overwrite").parquet(path)


def _write_batch(store_dir: str, preview_rows: int, echo: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % FOLD == 0:
            _fold(spark, store_dir, batch_id // FOLD)
        rows = distinct_records(batch, SLIM_COLUMNS)
        if batch_id:
            seen = spark.read.schema(_RANGES).parquet(_slot(store_dir, "ranges", batch_id - 1))
            rows = without_ranges(rows, seen)
        # Streamed rows keep the session's number of shuffle partitions, and every step below reads them all.
        rows = rows.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism).persist()
        try:
            # Collected before the writes start: this fills the cache once, where queries side by side would each do it.
            shown = rows.where(is_kept()).orderBy(*RECORD_ID).limit(preview_rows).select(_names(_PREVIEW)).toArrow()
            preview = spark.createDataFrame(shown, _PREVIEW).coalesce(1)
            rejected = (rows.where(F.col("outcome_code") > FILTERED).withColumnRenamed("rejected_line", "line")
                        .select(_names(_REJECTS)))
            table = reports.both_reports(rows).withColumn("kind", F.lit("count"))
            for kind, part in (("reject", rejected), ("preview", preview)):
                table = table.unionByName(part.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
            read = stretch_runs(rows.select(*RECORD_ID, F.lit(0).alias("copies")))
            ranges = merge_ranges(seen.union(read) if batch_id else read).coalesce(1)
            # Small tables take longer to plan and commit than to write, so they are written side by side.
            with ThreadPoolExecutor(2) as pool:
                writes = [pool.submit(_replace, part, _slot(store_dir, name, batch_id)) for name, part in
                          (("recent", table), ("ranges", ranges))]
            for task in writes:
                task.result()
            if echo:
                print(f"-------- batch {batch_id}: first {len(shown)} clean clicks --------")
            for row in shown.to_pylist():
                log.info("batch %d click %s", batch_id, row)
                if echo:
                    print(row)
            _replace(spark.range(batch_id, batch_id + 1, 1, 1).toDF("batch_id"), _slot(store_dir, "commits", batch_id))
        finally:
            rows.unpersist()

    return write


def start_click_stats(records: DataFrame, store_dir: str, checkpoint_dir: str, *,
                      trigger: dict | None = None, preview: int = PREVIEW_ROWS,
                      query_name: str | None = None, echo: bool = True) -> StreamingQuery:
    """Start the stream over ``records`` (a streaming DataFrame of message records).

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default is a 2-second
    processing-time trigger. Restarting with the same ``checkpoint_dir`` and ``store_dir``
    resumes where the last committed batch ended. With ``echo`` the first clean clicks of
    each batch are also printed, like a console sink, for whoever watches the stream.
    """
    writer = (slim_parsed(records).writeStream.foreachBatch(_write_batch(store_dir, preview, echo))
              .option("checkpointLocation", checkpoint_dir)
              .trigger(**(trigger or {"processingTime": "2 seconds"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _last_batch(spark: SparkSession, store_dir: str) -> int:
    """The newest committed batch, -1 before the first."""
    try:
        commits = spark.read.schema(_COMMIT).parquet(os.path.join(store_dir, "commits"))
    except AnalysisException:
        return -1
    last = commits.agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def _recent(spark: SparkSession, store_dir: str, first: int, last: int) -> DataFrame:
    """All rows of the batches ``first`` to ``last``, which lie in slots, with their ``batch_id``."""
    if last < first:
        return spark.createDataFrame([], f"{_ROWS}, batch_id bigint")
    rows = (spark.read.schema(f"{_ROWS}, slot int").option("basePath", os.path.join(store_dir, "recent"))
            .parquet(*[_slot(store_dir, "recent", b) for b in range(first, last + 1)]))
    return rows.withColumn("batch_id", F.lit(last).cast("long") - F.pmod(last - F.col("slot"), F.lit(2 * FOLD))).drop("slot")


def _all_rows(spark: SparkSession, store_dir: str, kind: str, schema: str) -> DataFrame:
    """The rows of one kind of every committed batch, with its ``batch_id``."""
    last = _last_batch(spark, store_dir)
    folds = max(last, 0) // FOLD
    rows = _recent(spark, store_dir, folds * FOLD, last)
    if folds:
        rows = rows.union(spark.read.schema(f"{_ROWS}, batch_id bigint").parquet(
            *[os.path.join(store_dir, "history", f"fold={n}") for n in range(1, folds + 1)]))
    return rows.where(F.col("kind") == kind).select(*_names(schema), "batch_id")


def microbatch_deltas(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per-batch click counts of committed batches, each batch counted alone."""
    return _all_rows(spark, store_dir, "count", COUNTS)


def preview_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """The first clean clicks of every committed batch."""
    return _all_rows(spark, store_dir, "preview", _PREVIEW)


def rejected_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every rejected line with its record and reason."""
    return _all_rows(spark, store_dir, "reject", _REJECTS)


def click_store_totals(spark: SparkSession, store_dir: str, category_seed: DataFrame,
                       referrer_seed: DataFrame) -> DataFrame:
    """Both stored counters: seed totals, the folded ones and the counts of later batches."""
    last = _last_batch(spark, store_dir)
    folds = max(last, 0) // FOLD
    counts = _recent(spark, store_dir, folds * FOLD, last).where("kind = 'count'").select(_names(COUNTS))
    if folds:
        counts = counts.union(spark.read.schema(COUNTS).parquet(_totals_path(store_dir, folds)))
    return counters.store_totals(category_seed, referrer_seed, counts)
