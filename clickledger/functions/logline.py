"""Access-log line parsing as Spark column expressions.

A line has tab-separated fields ``ip``, ``time``, ``request``, ``referrer``, ``status``;
further fields are ignored. Everything here is a built-in expression, so parsing stays inside
whole-stage code generation and works the same on batch and streaming DataFrames.

Rules, in the order a line is checked (the first failure is the reject reason):

* ``too_few_fields``: after stripping trailing tabs, fewer than five fields (or no line).
* ``bad_request``: the request, right-trimmed of spaces, has fewer than two space tokens.
* ``bad_category``: the second token starts with ``www`` (case-sensitive) but its second
  ``/`` piece (trailing empty pieces dropped) is missing, not ``[+-]?[0-9]+`` or not an INT.
  Any other second token means category 0.
* ``bad_time``: the time does not start with ``y-M-d H:m:s`` (4-digit year, 1-2 digits
  elsewhere) not followed by a digit, or that is not a real date-time.
* ``bad_status``: the status is not ``[+-]?[0-9]+`` within INT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REJECT_REASONS = ("too_few_fields", "bad_request", "bad_category", "bad_time", "bad_status")
# Outcome of a line as a small integer: kept, filtered (category 0), then each reason.
OUTCOMES = ("kept", "filtered") + REJECT_REASONS

# Whole-value integer text: optional sign, ASCII digits, nothing after (\z, not $, so a
# trailing newline or carriage return does not pass).
_INT_TEXT = r"^([+-]?[0-9]+)\z"
# Leading date-time: 4-digit year, then 1-2 digit month, day, hour, minute, second, and no
# digit right after it (trailing text such as a zone is ignored).
_TIME_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?![0-9])"


def strict_int(text: Column) -> Column:
    """INT value of plain integer text that fits, else null.

    The guard is a regex extract rather than a conditional, so the expression has no
    branches and shares its inputs with the rest of the parse.
    """
    return F.regexp_extract(text, _INT_TEXT, 1).try_cast("int")


def split_fields(line: Column) -> Column:
    """Tab-separated fields after trailing tabs are stripped."""
    return F.split(F.rtrim(line, F.lit("\t")), "\t")


def parse_line(line: Column) -> dict[str, Column]:
    """Columns of a parsed line: outcome_code, ip, ts, day, category_id, referrer,
    status_code, reason.

    ``reason`` is null for a valid line; the other columns are meaningful only then.
    ``outcome_code`` indexes :data:`OUTCOMES` (0 kept, 1 filtered, 2.. the reasons).
    """
    fields = split_fields(line)
    n_fields = F.coalesce(F.size(fields), F.lit(0))
    ip = F.get(fields, 0)
    time_text = F.get(fields, 1)
    request = F.get(fields, 2)
    referrer = F.get(fields, 3)
    status_text = F.get(fields, 4)

    tokens = F.split(F.rtrim(request), " ")
    n_tokens = F.coalesce(F.size(tokens), F.lit(0))
    target = F.get(tokens, 1)
    is_category = target.startswith("www")
    piece = F.get(F.split(F.rtrim(target, F.lit("/")), "/"), 1)
    category = strict_int(piece)
    category_id = F.when(is_category, category).otherwise(F.lit(0))

    ts = parse_log_time(time_text)
    status_code = strict_int(status_text)

    # The code is found first and names the reason. The other way round, the generated method gets
    # too long for the JVM to compile, and parsing takes twice as long.
    failed = {"too_few_fields": n_fields < 5, "bad_request": n_tokens < 2,
              "bad_category": is_category & category.isNull(), "bad_time": ts.isNull(),
              "bad_status": status_code.isNull(), "filtered": category_id == 0}
    code = F.coalesce(*[F.when(check, F.lit(OUTCOMES.index(name))) for name, check in failed.items()], F.lit(0))
    reason = F.when(code > 1, F.get(F.array(*[F.lit(o) for o in OUTCOMES]), code))
    return {
        "outcome_code": code,
        "ip": ip,
        "ts": ts,
        "day": day_text(ts),
        "category_id": category_id,
        "referrer": referrer,
        "status_code": status_code,
        "reason": reason,
    }


def parse_log_time(text: Column) -> Column:
    """Written local time of a log line as TIMESTAMP_NTZ, or null when it is not valid.

    No session time zone (and none of its daylight-saving gaps) takes part. Impossible dates, hour 24
    and second 60 give null. A cast reads the time several times as fast as a format pattern.
    """
    return F.regexp_extract(text, _TIME_TEXT, 0).try_cast("timestamp_ntz")


def day_text(ts: Column) -> Column:
    """The day of a time as ``yyyyMMdd``, from numbers, which is faster than a format pattern."""
    return F.lpad((F.year(ts) * 10000 + F.month(ts) * 100 + F.day(ts)).cast("string"), 8, "0")


def referrer_host(referrer: Column) -> Column:
    """Host of a referrer, or null when it has none.

    Each ``//`` becomes ``/`` (left to right, non-overlapping), trailing ``/`` are removed and
    the text is split on ``/``; with more than two pieces the second is the host. So
    ``https://a.example/`` has no host and ``a.example/x/y`` gives ``x``. Case and port are
    kept; an empty host counts as none.
    """
    path = F.rtrim(F.replace(referrer, F.lit("//"), F.lit("/")), F.lit("/"))
    first = F.instr(path, "/")
    rest = F.substr(path, first + 1)
    host = F.when((first > 0) & (F.instr(rest, "/") > 0), F.substring_index(rest, "/", 1))
    return F.when(host != "", host)


def search_text(referrer: Column) -> Column:
    """The search term in a referrer as it is written there, or an empty text.

    The query runs from the first ``?`` to the first ``#``. Its first ``&`` piece that begins with
    ``q=`` holds the term.
    """
    page = F.substring_index(referrer, "#", 1)
    query = F.substr(page, F.length(F.substring_index(page, "?", 1)) + 1)
    return F.regexp_extract(query, r"(?:^\?|&)q=([^&]*)", 1)


def decode_query_text(text: Column) -> Column:
    """Query text with ``+`` as a space and each ``%`` and two hex digits as that byte.

    Any other ``%`` stays. The bytes are read as UTF-8; invalid ones become U+FFFD.
    """
    parts = F.regexp_extract_all(F.replace(text, F.lit("+"), F.lit(" ")), F.lit("%[0-9A-Fa-f]{2}|%|[^%]+"), F.lit(0))
    digits = F.transform(parts, lambda part: F.when(
        part.startswith("%") & (F.length(part) == 3), F.substring(part, 2, 2)).otherwise(F.hex(part)))
    return F.make_valid_utf8(F.unhex(F.array_join(digits, "")).cast("string"))
