"""Column expressions shared by the operators.

All helpers build JVM-side expressions, so plans stay inside whole-stage
code generation and never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null.

    Money sums stay decimal until this single division, so results carry no
    intermediate rounding.
    """
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def status_is(status: str, column: str = "status") -> Column:
    """Exact status match: case and white space count, null never matches."""
    return F.col(column) == F.lit(status)


def type_is(event_type: str, column: str = "event_type") -> Column:
    """Exact event-type match: case and white space count."""
    return F.col(column) == F.lit(event_type)


def users_where(condition: Column, user: str = "user_id") -> Column:
    """User id where ``condition`` holds, else null -- feed to a distinct count."""
    return F.when(condition, F.col(user))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = micros_between(later, earlier)
    return (diff / F.lit(MICROS_PER_SECOND)).cast("long")


def day_gap(later: str | Column, earlier: str | Column) -> Column:
    """Whole days between two dates as a double (null if either is null)."""
    return F.datediff(col_(later), col_(earlier)).cast("double")


def month_start(d: str | Column) -> Column:
    return F.trunc(col_(d), "month")


def months_apart(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from month(earlier) to month(later)."""
    lo, hi = col_(earlier), col_(later)
    return ((F.year(hi) - F.year(lo)) * 12 + F.month(hi) - F.month(lo)).cast("long")


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded regardless of data size.
    """
    return df.join(F.broadcast(scalars), how="cross")
