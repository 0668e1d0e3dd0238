"""Time expressions. Every instant is UTC (the session zone is set to UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds; NULL stays NULL."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday name.

    The week is the ISO-8601 week number while the year is the calendar year,
    so 2018-12-31 is week 1 of 2018 and 2021-01-01 is week 53 of 2021.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": F.date_format(c, "E"),
    }


def utc_date(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def file_date(source_file: Column | str) -> Column:
    """The ``yyyy-mm-dd`` date embedded in a log file name, NULL if absent."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    text = F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))


def week_monday(ts: Column | str) -> Column:
    """The Monday (UTC) of the week containing ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.date_trunc("week", c))
