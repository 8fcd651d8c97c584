"""Parsing and key expressions.

All of them are JVM-side expressions, so they stay inside whole-stage code
generation and are pushed below joins by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, then month and day.
DATE_FORMAT = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_shaped(text: Column) -> Column:
    return (F.length(text) == 10) & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")


def strict_date(text) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; NULL stays NULL and any other
    text, including impossible days such as 2026-02-30, fails the job
    whether or not the session runs in ANSI mode. The shape test plus a
    plain cast is several times cheaper per row than a pattern parser."""
    text = _col(text)
    # Most texts are dates, so they are read once and only the others are looked at again.
    failure = F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), text)).cast("date")
    return F.coalesce(try_strict_date(text), F.when(text.isNotNull(), failure))


def per_rate(value, rate) -> Column:
    """``value / rate`` for a rate in units per base unit. A zero rate is a
    data error and fails the job in any session mode; NULL gives NULL."""
    value, rate = _col(value), _col(rate)
    return F.when(rate == 0, F.raise_error(F.lit("exchange rate of zero")).cast("double")).otherwise(value / rate)


def try_strict_date(text) -> Column:
    """As ``strict_date`` but NULL instead of failing."""
    text = _col(text)
    return F.when(_date_shaped(text), text.try_cast("date"))


def ledger_text(c) -> Column:
    """The date part of a ledger date: dots become dashes, first 10 characters."""
    return F.substring(F.replace(_col(c), F.lit("."), F.lit("-")), 1, 10)


def ledger_date(c) -> Column:
    """Trade date as typed: every '.' becomes '-', the first 10 characters
    are read as a date (`2024.03.05.` and `2024-03-05 10:15` both give
    2024-03-05). NULL stays NULL; any other unreadable text fails the job."""
    return strict_date(ledger_text(c))


def quote_day(c) -> Column:
    """Quote day: the first 10 characters of a feed timestamp, no time-zone shift."""
    return strict_date(F.substring(_col(c), 1, 10))


def whole_date(c) -> Column:
    """A text that must be exactly a date."""
    return strict_date(_col(c))


def date_key(c) -> Column:
    """Calendar key yyyyMMdd as a long; sorts like the date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def asset_key(c) -> Column:
    """Stable asset key: the first 15 hex digits of MD5 of the ticker's
    UTF-8 bytes, read as a base-16 integer (60 bits, always positive)."""
    return F.conv(F.substring(F.md5(_col(c)), 1, 15), 16, 10).cast("long")


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, Unicode white space included
    (tabs, no-break spaces); ``F.trim`` would strip spaces only."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
