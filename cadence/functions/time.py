"""Time expressions over epoch-millisecond event times.

Every calendar part is computed in UTC with integer arithmetic on the epoch
value, so results do not depend on the session time zone and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, divisor: int) -> Column:
    """Integer floor division that is exact for large and negative values."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("long")


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(c))


def epoch_ms_to_second(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp cut to the whole second (floor)."""
    return F.timestamp_seconds(floor_div(c, MS_PER_SECOND))


def utc_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.date_from_unix_date(floor_div(ts_ms, MS_PER_DAY).cast("int"))


def utc_hour(ts_ms: Column | str) -> Column:
    """UTC hour of day (0-23) of an epoch-millisecond time."""
    return (F.pmod(_col(ts_ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def weekday_monday0(date: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(date)


def weekday_sunday0(date: Column) -> Column:
    """Day of week with Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(date) - 1).cast("int")


def calendar_parts(ts_ms: Column | str, *, with_day: bool = True,
                   sunday_first: bool = False) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday in UTC.

    The week is the ISO 8601 week number while the year is the calendar year,
    so 2027-01-01 has week 53 and year 2027.
    """
    d = utc_date(ts_ms)
    parts = {"hour": utc_hour(ts_ms)}
    if with_day:
        parts["day"] = F.dayofmonth(d)
    parts["week"] = F.weekofyear(d)
    parts["month"] = F.month(d)
    parts["year"] = F.year(d)
    parts["weekday"] = weekday_sunday0(d) if sunday_first else weekday_monday0(d)
    return {name: expr.cast("int") for name, expr in parts.items()}


def file_date(path: Column | str) -> Column:
    """The YYYY-MM-DD date embedded in a daily file name, or null."""
    text = F.regexp_extract(_col(path), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def dated_log_key(load_date, pattern: str = "log_data/{Y}/{m}/{Y}-{m}-{d}-events.json") -> str:
    """Render the relative path of the daily log file for one load date."""
    return pattern.format(Y=f"{load_date.year:04d}", m=f"{load_date.month:02d}",
                          d=f"{load_date.day:02d}")
