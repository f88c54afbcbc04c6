"""Plain-Python versions of the click-log rules, used as brute-force checks in tests."""

from __future__ import annotations

import datetime as dt
import re

_INT = re.compile(r"[+-]?[0-9]+\Z")
_TIME = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?![0-9])")


def _int32(text):
    if text is None or not _INT.match(text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def _jsplit(text, sep):
    """Split that drops trailing empty pieces, as the JVM's String.split does."""
    parts = text.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def parse(line):
    """(reason, fields) for one line; fields is a dict when the line is valid."""
    if line is None:
        return "too_few_fields", None
    f = line.rstrip("\t").split("\t")
    if len(f) < 5:
        return "too_few_fields", None
    ip, time, request, referrer, status = f[:5]
    tokens = request.rstrip(" ").split(" ")
    if len(tokens) < 2:
        return "bad_request", None
    cat = 0
    if tokens[1].startswith("www"):
        pieces = _jsplit(tokens[1], "/")
        cat = _int32(pieces[1]) if len(pieces) > 1 else None
        if cat is None:
            return "bad_category", None
    m = _TIME.match(time)
    ts = None
    if m:
        y, mo, d, h, mi, s = (int(x) for x in m.groups())
        try:
            ts = dt.datetime(y, mo, d, h, mi, s)
        except ValueError:
            ts = None
    if ts is None:
        return "bad_time", None
    code = _int32(status)
    if code is None:
        return "bad_status", None
    return None, {"ip": ip, "ts": ts, "day": ts.strftime("%Y%m%d"), "category_id": cat,
                  "referrer": referrer, "status_code": code}


def host(referrer):
    pieces = _jsplit(referrer.replace("//", "/"), "/")
    h = pieces[1] if len(pieces) > 2 else ""
    return h or None
