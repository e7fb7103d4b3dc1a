"""Time expressions that do not depend on the session time zone.

Spark renders and truncates ``timestamp`` values in the session time zone.
Tracking data is defined in UTC, so every helper here works on
``unix_micros`` arithmetic instead: the results are the same whatever
``spark.sql.session.timeZone`` says, and they stay plain codegen-friendly
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .values import computed_once

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def truncate_micros(ts, unit_micros: int) -> Column:
    """Truncate a timestamp to a whole number of ``unit_micros`` since the epoch (UTC)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_hour(ts) -> Column:
    return truncate_micros(ts, MICROS_PER_HOUR)


def utc_minute(ts) -> Column:
    return truncate_micros(ts, MICROS_PER_MINUTE)


def truncate_millis(ts) -> Column:
    """Drop sub-millisecond digits (truncation, never rounding)."""
    return truncate_micros(ts, 1000)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def format_utc_millis(ts) -> Column:
    """Render as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, truncating to milliseconds."""
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    hours = F.floor(of_day / MICROS_PER_HOUR)
    minutes = F.floor(of_day / MICROS_PER_MINUTE) % 60
    seconds = F.floor(of_day / MICROS_PER_SECOND) % 60
    millis = F.floor(of_day / 1000) % 1000
    return F.when(
        micros.isNotNull(),
        F.concat(
            utc_day(ts).cast("string"), F.lit("T"),
            two(hours), F.lit(":"), two(minutes), F.lit(":"), two(seconds),
            F.lit("."), F.lpad(millis.cast("string"), 3, "0"), F.lit("Z"),
        ),
    )


# ISO-8601 grammar accepted for client and server clocks (after every "Z" is
# read as "+00:00"): a calendar or week date, then optionally any one
# separator, a time and an offset, each time part either all with colons or
# all without.
_DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{8}|\d{4}-W\d{2}(?:-\d)?|\d{4}W\d{2}\d?)"
_HMS = r"(?:\d{2}(?::\d{2}(?::\d{2}(?:[.,]\d+)?)?)?|\d{2}(?:\d{2}(?:\d{2}(?:[.,]\d+)?)?)?)"
_STRICT = "^" + _DATE + r"(?:[\s\S]" + _HMS + r"(?:[+-]" + _HMS + r")?)?\z"

# The same text split into fields (applied only to text matching _STRICT):
# 1 year, 2 month, 3 day (calendar dates), 4 week, 5 weekday (week dates),
# 6-9 hour, minute, second, fraction, 10 offset sign, 11-14 offset fields.
_HMS_FIELDS = r"(\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
_FIELDS = (
    r"^(\d{4})-?(?:(\d{2})-?(\d{2})|W(\d{2})-?(\d)?)"
    r"(?:[\s\S]" + _HMS_FIELDS + r"(?:([+-])" + _HMS_FIELDS + r")?)?\z"
)
_FIELD_COUNT = 14


def _micros_of_fraction(frac: Column) -> Column:
    """Fraction digits as microseconds; digits beyond six are dropped."""
    return F.when((frac == "") | frac.isNull(), F.lit(0)).otherwise(
        F.rpad(F.substring(frac, 1, 6), 6, "0").try_cast("int"))


def _numbers(parts: Column) -> Column:
    """The field array as integers (NULL where a field is unset)."""
    return F.transform(parts, lambda v: F.when(v != "", v.try_cast("int")))


def _midnight(nums: Column) -> Column:
    """UTC midnight of the calendar or ISO week date in the fields; NULL if it does not exist."""

    def num(i: int) -> Column:
        return F.get(nums, i - 1)

    year, month, day, week = num(1), num(2), num(3), num(4)
    week_day = F.coalesce(num(5), F.lit(1))
    # ISO week 1 starts on the Monday of the week holding 4 January.
    jan4 = F.make_date(F.coalesce(year, F.lit(2000)), F.lit(1), F.lit(4))
    week_date = F.date_add(F.date_sub(jan4, F.weekday(jan4)), (week - 1) * 7 + (week_day - 1))
    week_ok = week.between(1, 53) & week_day.between(1, 7) & (F.weekofyear(week_date) == week)
    return F.when(year >= 1, F.when(
        month.isNotNull(), F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    ).when(week_ok, F.try_make_timestamp(
        F.year(week_date), F.month(week_date), F.dayofmonth(week_date), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))))


def _assemble(parts: Column, nums: Column, midnight: Column) -> Column:
    """UTC timestamp from the staged fields, their integer values and the date's midnight."""

    def num(i: int) -> Column:
        return F.coalesce(F.get(nums, i - 1), F.lit(0))

    hh, mi, ss, oh, om, osec = num(6), num(7), num(8), num(11), num(12), num(13)
    sign = F.when(F.get(parts, 9) == "-", F.lit(-1)).otherwise(F.lit(1))
    ok = (
        midnight.isNotNull()
        & (hh <= 23) & (mi <= 59) & (ss <= 59) & (oh <= 23) & (om <= 59) & (osec <= 59)
    )
    local = (
        F.unix_micros(midnight) + hh.cast("bigint") * MICROS_PER_HOUR + mi.cast("bigint") * MICROS_PER_MINUTE
        + ss.cast("bigint") * MICROS_PER_SECOND + _micros_of_fraction(F.get(parts, 8)).cast("bigint")
    )
    offset = sign * (
        oh.cast("bigint") * MICROS_PER_HOUR + om.cast("bigint") * MICROS_PER_MINUTE
        + osec.cast("bigint") * MICROS_PER_SECOND + _micros_of_fraction(F.get(parts, 13)).cast("bigint")
    )
    return F.when(ok, F.timestamp_micros(local - offset))


def iso_fields(text) -> Column:
    """Array of the ISO-8601 fields of ``text``; NULL when the text is not valid ISO-8601.

    One regex evaluation per row: the match is rewritten as its groups joined
    by ``|`` and split once.
    """
    s = F.regexp_replace(_col(text), "Z", "+00:00")
    template = "|".join(f"${i}" for i in range(1, _FIELD_COUNT + 1))
    return F.when(s.rlike(_STRICT), F.split(F.regexp_replace(s, _FIELDS, template), r"\|"))


# How trackers and servers write their clocks. Spark's own reader agrees with the rules below on such texts where it reads them at all.
_USUAL = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})\z"


def usual_timestamp(text) -> Column:
    """UTC timestamp of a clock written with date, time, seconds and offset; NULL for any other form or an impossible time."""
    return F.when(_col(text).rlike(_USUAL), _col(text).try_cast("timestamp"))


def with_iso_timestamp(df: DataFrame, text, out: str) -> DataFrame:
    """Add ``out``: ISO-8601 ``text`` read as a UTC timestamp, NULL when invalid.

    Accepted: a calendar date (``YYYY-MM-DD`` or ``YYYYMMDD``) or an ISO week
    date (``YYYY-Www[-D]`` or ``YYYYWww[D]``), optionally followed by any one
    separator character and a time (``hh``, ``hh:mm``, ``hh:mm:ss``, ``hhmm``,
    ``hhmmss``, seconds with an optional ``.``/``,`` fraction of which digits
    beyond six are dropped), optionally followed by an offset in the same
    shapes after ``+`` or ``-``. ``Z`` stands for ``+00:00``; no offset means
    UTC. Dates and times must exist (no 30 February, no 24:00).

    Only texts that :func:`usual_timestamp` leaves are split into fields, which
    takes many times as long. The fields, their integer values and the date's midnight are each
    computed once for a row, also where a filter on ``out`` repeats its expression.
    """
    def read(parts: Column) -> Column:
        return computed_once(_numbers(parts), lambda nums: computed_once(_midnight(nums), lambda midnight: _assemble(parts, nums, midnight)))

    return df.withColumn(out, F.coalesce(usual_timestamp(text), computed_once(iso_fields(text), read)))
