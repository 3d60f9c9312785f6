"""Time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revcell.functions.text import _col


def int_div(c, d: int) -> Column:
    """Integral division truncating toward zero, like Java's long division."""
    return F.call_function("div", _col(c), F.lit(d))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp: milliseconds rounded down, then
    divided by 1000 truncating toward zero (1.5 s before the epoch gives -1)."""
    return int_div(F.unix_millis(_col(ts).cast("timestamp")), 1000)


def day_start_seconds(day) -> Column:
    """Epoch seconds of 00:00 UTC of a yyyyMMdd day string (independent of
    the session time zone)."""
    return F.unix_date(F.to_date(_col(day), "yyyyMMdd")).cast("bigint") * F.lit(86400)


def epoch_day(seconds) -> Column:
    """yyyyMMdd of the UTC date of epoch seconds."""
    days = F.floor(_col(seconds) / F.lit(86400)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")
