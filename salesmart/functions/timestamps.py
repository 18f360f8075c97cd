"""Date text handling.

Sources keep dates as ``YYYY-MM-DD HH:MM:SS`` text. A value is *valid* when it
has exactly that layout and names a real date and time, so zero dates, month
13, 31 February, other layouts and surrounding spaces or line breaks are all
invalid. All parsed values are ``timestamp_ntz``: wall-clock times with no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The one accepted layout of date text.
TIMESTAMP_TEXT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp_lenient(col: Column | str) -> Column:
    """Valid text to ``timestamp_ntz``; everything else (bad, empty, NULL) to NULL."""
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_TEXT_REGEX), c.try_cast("timestamp_ntz"))


def is_valid_timestamp_text(col: Column | str) -> Column:
    """True when the text parses under ``parse_timestamp_lenient``; NULL text is False."""
    return F.coalesce(parse_timestamp_lenient(col).isNotNull(), F.lit(False))


def parse_timestamp_strict(col: Column | str, what: str = "timestamp") -> Column:
    """Valid text to ``timestamp_ntz``; empty or NULL text to NULL; other text fails the job."""
    c = _c(col)
    parsed = parse_timestamp_lenient(c)
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid {what} text: "), c)).cast("timestamp_ntz"))
    )


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_c(ts))


def month_label(ts_or_date: Column | str) -> Column:
    """``YYYY-MM`` text of a date or timestamp."""
    return F.date_format(_c(ts_or_date), "yyyy-MM")
