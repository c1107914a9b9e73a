"""Timestamp parsing of delivered time texts.

Each accepted form is first matched as a whole by a regular expression, then parsed with
a fixed pattern, so a text never matches a form only partly and impossible dates give
NULL (or fail, for the strict parser).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forms accepted by the automatic parser: (whole-text regex, Spark datetime pattern).
_ISO_DATE = (r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd")
_US = (
    (r"^\d{2}/\d{2}/\d{4}\z", "MM/dd/yyyy"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z", "MM/dd/yyyy HH:mm"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z", "MM/dd/yyyy HH:mm:ss"),
)
_DAY_MONTH_NAME = (
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4}\z", "d-MMM-yyyy"),
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4} \d{1,2}:\d{2}\z", "d-MMM-yyyy H:mm"),
)
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(\.\d+)?|T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)\z"
_EPOCH = r"^\d+\z"
# Largest number of seconds that fits a timestamp in microseconds.
_LAST_SECOND = 9_223_372_036_854
_FORMAT_FORM = r"^\d{1,2}-[A-Za-z]{3}-\d{4} \d{1,2}:\d{2}\z"
_STRICT_FORM = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _try_parse(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")


def parse_ts_auto(col: Column | str) -> Column:
    """Timestamp (no zone) of a readership time text in any accepted form, else NULL.

    Accepted after trimming surrounding spaces: ``yyyy-MM-dd``; ``yyyy-MM-dd HH:mm:ss``
    with an optional fraction, also with ``T`` and an optional trailing ``Z`` (wall time
    kept); ``MM/dd/yyyy`` with optional ``HH:mm`` or ``HH:mm:ss``; ``d-MMM-yyyy`` with an
    optional ``H:mm`` (English month abbreviation, any case); digits only, as seconds
    since 1970-01-01 00:00:00 UTC.
    """
    s = F.trim(_col(col))
    iso = F.regexp_replace(F.regexp_replace(s, "Z$", ""), "T", " ")
    iso = F.regexp_replace(iso, r"(\.\d{6})\d+$", "$1")  # timestamps hold microseconds
    branches = [(s.rlike(_ISO_TIME), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")).cast("timestamp_ntz"))]
    branches.append((s.rlike(_ISO_DATE[0]), _try_parse(s, _ISO_DATE[1])))
    branches += [(s.rlike(rx), _try_parse(s, pat)) for rx, pat in _US + _DAY_MONTH_NAME]
    seconds = s.try_cast("decimal(38,0)")
    epoch = F.timestamp_seconds(F.when(seconds <= _LAST_SECOND, seconds).cast("bigint")).cast("timestamp_ntz")
    branches.append((s.rlike(_EPOCH), epoch))
    out = None
    for cond, value in branches:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def parse_ts_format(col: Column | str) -> Column:
    """``d-MMM-yyyy H:mm`` (e.g. ``5-mar-2024 3:07``) as a timestamp; NULL otherwise."""
    s = _col(col)
    return F.when(s.rlike(_FORMAT_FORM), _try_parse(s, "d-MMM-yyyy H:mm"))


def parse_ts_strict(col: Column | str, what: str = "extraction_date") -> Column:
    """Day-first ``d/M/yyyy H:mm:ss`` as a timestamp; NULL stays NULL.

    Any other text raises an error naming the value, failing the job instead of
    silently producing NULL.
    """
    s = _col(col)
    parsed = F.when(s.rlike(_STRICT_FORM), _try_parse(s, "d/M/yyyy H:mm:ss"))
    failure = F.raise_error(F.concat(F.lit(f"invalid {what} text: '"), s, F.lit("'"))).cast("timestamp_ntz")
    return F.when(s.isNull(), F.lit(None).cast("timestamp_ntz")).when(parsed.isNotNull(), parsed).otherwise(failure)
