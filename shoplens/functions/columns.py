"""Scalar column expressions.  All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, places: int) -> Column:
    """Round as the dashboard does: ``floor(x * 10^d + 0.5) / 10^d`` in doubles.

    The scaling multiplies in binary first, so 1.005 becomes 1.0 here while
    Spark's decimal ``round`` would give 1.01.
    """
    scale = float(10 ** places)
    return (F.floor(col_of(c).cast("double") * F.lit(scale) + F.lit(0.5)).cast("double")
            / F.lit(scale))


def percent(num: Column, den: Column, places: int = 1) -> Column:
    """``(100.0 * num) / den`` in doubles, rounded half up; 0.0 when ``den``
    is zero.  The multiplication comes first: 100 * 46 / 160 is exactly
    28.75 and rounds to 28.8, while 100 * (46 / 160) is just under it."""
    ratio = F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))
    return F.coalesce(round_half_up(ratio, places), F.lit(0.0))


def count_of(map_col: Column | str, key: str) -> Column:
    """The count stored under ``key`` in a count map; a missing entry reads as 0."""
    return F.coalesce(F.try_element_at(col_of(map_col), F.lit(key)), F.lit(0)).cast("long")


def count_if(cond: Column) -> Column:
    """Aggregate: the number of rows where ``cond`` is true (nulls are false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def is_event(name: str, event: Column | str = "event") -> Column:
    """Exact, case-sensitive match of the event name (null is false)."""
    return F.coalesce(col_of(event) == F.lit(name), F.lit(False))


def utc_epoch_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC whatever the session zone."""
    return F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_SECOND * SECONDS_PER_DAY))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) in UTC."""
    micros = F.unix_micros(col_of(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_SECOND * SECONDS_PER_DAY))
                   / F.lit(MICROS_PER_SECOND * 3600)).cast("int")


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(utc_epoch_day(ts).cast("int"))


def utc_day_of_week(ts: Column | str) -> Column:
    """ISO day of week in UTC: 1 is Monday, 7 is Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_epoch_day(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def duration(seconds: int) -> str:
    """A window length for ``F.window``."""
    return f"{int(seconds)} seconds"


def parse_wire_time(text: Column | str) -> Column:
    """Read ``YYYY-MM-DDTHH:MM:SS`` as a UTC timestamp; null unless it is a real
    date-time written in exactly that form."""
    t = col_of(text)
    well_formed = t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(well_formed, parsed)


def parse_emitted_time(text: Column | str) -> Column:
    """Read an ISO local date-time with optional fractional seconds as UTC."""
    t = col_of(text)
    well_formed = t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
    # Fractions beyond microseconds are cut, never rounded.
    cut = F.regexp_replace(t, r"(\.\d{6})\d+$", "$1")
    parsed = F.try_to_timestamp(F.concat(cut, F.lit("Z")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]X"))
    return F.when(well_formed, parsed)


def wire_time_text(ts: Column | str) -> Column:
    """A UTC timestamp written as ``YYYY-MM-DDTHH:MM:SS``."""
    return F.date_format(F.to_utc_timestamp(col_of(ts), F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss")


def shortest_decimal(x: Column | str) -> Column:
    """The shortest decimal text that reads back as the same double, always with
    a digit after the point and never in exponent notation (248.75, 39.0)."""
    text = col_of(x).cast("double").cast("string")
    part = [F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5)]
    digits = F.concat(part[1], F.regexp_replace(part[2], "0+$", ""))
    exponent = part[3].try_cast("int")
    small = F.concat(part[0], F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), exponent + 1 - F.length(digits)))
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(part[0], F.substring(whole, F.lit(1), exponent + 1), F.lit("."),
                     F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(exponent < 0, small).when(exponent >= 0, large).otherwise(text)


def trim_point_zero(text: Column) -> Column:
    """Drop a trailing ``.0`` (``15.0`` -> ``15``; ``12.5`` stays)."""
    return F.regexp_replace(text, r"\.0$", "")
