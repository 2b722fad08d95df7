"""Time conversions as column expressions: epoch seconds both ways, fractional-day shifts, text.

Payloads carry times as whole epoch seconds truncated toward zero, the way integer conversion of
a datetime does it: 1969-12-31 23:59:58.5 is -1, not -2 (which unix_seconds would give).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000

# Accepted request-time layouts: date and time with seconds, without seconds, and ISO with a T.
TIME_TEXT_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "yyyy-MM-dd'T'HH:mm:ss")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Microseconds since 1970-01-01, for TIMESTAMP or (time-zone free) TIMESTAMP_NTZ columns."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))
    return F.unix_micros(_col(c))


def div_toward_zero(x: Column, d: int) -> Column:
    """Integral quotient of a long by d, truncated toward zero (x - x % d is an exact multiple)."""
    return ((x - x % F.lit(d)) / F.lit(d)).cast("long")


def epoch_seconds(c: str | Column) -> Column:
    """Whole epoch seconds of a TIMESTAMP, truncated toward zero; null stays null."""
    return div_toward_zero(F.unix_micros(_col(c)), MICROS_PER_SECOND)


def to_epoch_seconds(df: DataFrame, cols: list[str], suffix: str = "") -> DataFrame:
    """Replace (or, with a suffix, add) each named TIMESTAMP column by its epoch seconds."""
    for c in cols:
        df = df.withColumn(c + suffix, epoch_seconds(c))
    return df


def from_epoch_seconds_col(c: str | Column) -> Column:
    """TIMESTAMP from whole epoch seconds (negative before 1970)."""
    return F.timestamp_seconds(_col(c))


def from_epoch_seconds(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each named column of epoch seconds by a TIMESTAMP."""
    for c in cols:
        df = df.withColumn(c, from_epoch_seconds_col(c))
    return df


def shift_days(c: str | Column, days: float | Column) -> Column:
    """Shift a timestamp by a possibly fractional number of days, to the microsecond.

    date_add would drop the fraction; this adds round(days * 86400e6) microseconds.
    """
    d = days if isinstance(days, Column) else F.lit(float(days))
    micros = F.round(d * F.lit(86400.0 * MICROS_PER_SECOND)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, _col(c))


def parse_time_text(c: str | Column) -> Column:
    """Parse UTC time text in one of TIME_TEXT_FORMATS; null when none fits exactly.

    An explicit +0000 offset is appended so the result does not depend on the session time zone.
    """
    text = F.concat(_col(c), F.lit(" +0000"))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f + " xx")) for f in TIME_TEXT_FORMATS])


def utc(ts: str) -> datetime:
    """A timezone-aware UTC datetime from 'YYYY-MM-DD[ HH:MM[:SS]]' text, for parameters."""
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(ts, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"unparsable time {ts!r}")


def to_micros(ts: datetime | str) -> int:
    """Epoch microseconds of an instant given as a datetime (naive means UTC) or UTC text."""
    if isinstance(ts, str):
        ts = utc(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return (ts - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def ts_lit(ts: datetime | str) -> Column:
    """A TIMESTAMP literal for an instant given as a datetime (naive means UTC) or UTC text."""
    return F.timestamp_micros(F.lit(to_micros(ts)))


def ts_ntz_lit(ts: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal for wall-clock text or a datetime."""
    if isinstance(ts, datetime):
        ts = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(ts).cast("timestamp_ntz")


def time_lit(ts: datetime | str, dtype: T.DataType) -> Column:
    """A literal of the column's own timestamp type."""
    return ts_ntz_lit(ts) if isinstance(dtype, T.TimestampNTZType) else ts_lit(ts)


def seconds_interval(seconds: int | float) -> Column:
    """A day-time interval literal of the given number of seconds (microsecond precision)."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(seconds)).cast("decimal(18,6)"))


def age_days(now: datetime | str, c: str | Column) -> Column:
    """(now - c) in days as a double; negative for times after now."""
    return (F.lit(to_micros(now)) - F.unix_micros(_col(c))) / F.lit(86400.0 * MICROS_PER_SECOND)


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    m = F.unix_micros(_col(c))
    day = F.lit(86400 * MICROS_PER_SECOND)
    return F.date_from_unix_date(((m - F.pmod(m, day)) / day).cast("int"))


def time_bucket(c: str | Column, dtype: T.DataType | None, width_micros: int) -> Column:
    """Index of the fixed-width time bucket holding a timestamp: floor(epoch micros / width).

    Non-decreasing in time, so a time never falls in an earlier bucket than an earlier time.
    """
    m = epoch_micros(c, dtype)
    return ((m - F.pmod(m, F.lit(width_micros))) / F.lit(width_micros)).cast("long")
