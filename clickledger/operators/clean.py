"""Log cleaning: typed clean clicks, the rejects quarantine and the outcome audit.

Parsing is one projection of column expressions (see :mod:`clickledger.functions.logline`)
that Spark evaluates once per line with common subexpressions shared. Every later filter
works on the *output of an aggregate* (the record de-duplication, or the report's own
``count_if``), never directly on the parse: a filter on the parsed columns would be pushed
into the scan's projection, and predicates do not share subexpressions, so each line would
be split and matched once per reference.

Each function takes DataFrames of message records or of lines and works the same on batch
and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.logline import OUTCOMES, parse_line, referrer_host, search_text
from clickledger.sources.topic import record_values

RECORD_ID = ["topic", "partition", "offset"]
CLEAN_COLUMNS = ["ip", "ts", "day", "category_id", "referrer", "status_code"]
KEPT, FILTERED = 0, 1
# Text columns are carried as grouping keys of the de-duplication; the others as max().
_TEXT = {"ip", "day", "referrer", "host", "search_text", "reason", "rejected_line", "topic"}


def parsed_columns(line: Column) -> dict[str, Column]:
    """Every parsed column of a line, plus what its referrer tells and, for rejects, the line."""
    cols = parse_line(line)
    cols["host"] = referrer_host(cols["referrer"])
    cols["search_text"] = search_text(cols["referrer"])
    cols["rejected_line"] = F.when(cols["reason"].isNotNull(), line)
    return cols


def parse_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Record id, ``keep`` columns and every parsed column of the decoded value."""
    cols = parsed_columns(record_values(records))
    return records.select(*RECORD_ID, *(keep or []), *[c.alias(n) for n, c in cols.items()])


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and every parsed column of a ``value`` text column."""
    cols = parsed_columns(F.col("value"))
    return lines.select(*(keep or []), *[c.alias(n) for n, c in cols.items()])


def distinct_records(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (topic, partition, offset) with ``outcome_code`` and ``columns``.

    A record fetched twice counts once. Copies are identical rows, so grouping on the id
    plus the text columns and taking max() of the numeric ones returns the record's own
    values; the aggregate runs map-side first, so only one slim row per record and task is
    shuffled. Its output is also where later filters on the outcome stop.
    """
    keys = [c for c in columns if c in _TEXT and c not in RECORD_ID]
    values = [c for c in columns if c not in _TEXT and c not in RECORD_ID]
    return parsed.groupBy(*RECORD_ID, *keys).agg(
        F.max("outcome_code").alias("outcome_code"), *[F.max(v).alias(v) for v in values])


def is_kept() -> Column:
    return F.col("outcome_code") == KEPT


def clean_clicks(records: DataFrame, columns: list[str] | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Distinct clean clicks (valid, category not 0) of message records.

    ``columns`` picks the parsed columns to carry (default: all clean-click columns);
    ``keep`` adds record columns such as ``timestamp``.
    """
    columns = list(columns or CLEAN_COLUMNS) + list(keep or [])
    rows = distinct_records(parse_records(records, keep), columns)
    return rows.where(is_kept()).select(*RECORD_ID, *[_never_null(c) for c in columns])


def _never_null(name: str) -> Column:
    """Text fields of a clean click always exist; saying so keeps Spark from inferring
    not-null filters on them and pushing those into the parse, which would run it again."""
    if name in ("ip", "day", "referrer"):
        return F.coalesce(F.col(name), F.lit("")).alias(name)
    return F.col(name)


def rejects(records: DataFrame) -> DataFrame:
    """Distinct records whose line fails a check: the line as read and the first reason."""
    rows = distinct_records(parse_records(records), ["rejected_line", "reason"])
    return (rows.where(F.col("outcome_code") > FILTERED)
            .select(*RECORD_ID, F.col("rejected_line").alias("line"), "reason"))


def line_outcomes(parsed_lines: DataFrame) -> DataFrame:
    """How many ``lines`` of a log file share day, host, category and outcome, or are one rejected line."""
    return parsed_lines.groupBy("outcome_code", "day", "host", "category_id", "rejected_line", "reason").agg(
        F.count(F.lit(1)).alias("lines"))


def line_rejects(outcomes: DataFrame) -> DataFrame:
    """Rejected lines of a plain log file with their reason."""
    return (outcomes.where(F.col("outcome_code") > FILTERED)
            .groupBy(F.col("rejected_line").alias("line"), "reason").agg(F.sum("lines").alias("lines")))


def outcome_counts(records: DataFrame) -> DataFrame:
    """How many distinct records were kept, filtered or rejected per reason."""
    per_record = distinct_records(parse_records(records), [])
    names = F.array(*[F.lit(o) for o in OUTCOMES])
    return (per_record.groupBy("outcome_code").agg(F.count(F.lit(1)).alias("records"))
            .select(F.element_at(names, F.col("outcome_code") + 1).alias("outcome"), "records"))
