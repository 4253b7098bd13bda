"""Small column helpers shared by the other function modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def empty_strings() -> Column:
    """An empty ``ARRAY<STRING>``."""
    return F.array().cast("array<string>")


def safe_ratio(numerator, denominator, zero=None) -> Column:
    """``numerator / denominator`` as a double; ``zero`` when the denominator is 0 or NULL."""
    numerator, denominator = as_col(numerator), as_col(denominator)
    zero_col = F.lit(zero).cast("double")
    return F.when(F.coalesce(denominator, F.lit(0)) == 0, zero_col) \
            .otherwise(numerator.cast("double") / denominator.cast("double"))


def utc_hour(ts) -> Column:
    """Truncate a timestamp to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(as_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
