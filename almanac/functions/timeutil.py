"""Time literals and cutoffs.

Every job takes an explicit ``as_of`` instead of reading the clock, so runs
are repeatable.  Literals are built as ``timestamp_ntz`` so they compare
with the store's naive timestamps without any time-zone shift, and Catalyst
folds them into the Parquet scan filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = str | dt.datetime | dt.date


def to_datetime(value: TimeLike) -> dt.datetime:
    """Parse an ``as_of`` given as text, date or datetime into a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_lit(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def cutoff(as_of: TimeLike, days: int) -> dt.datetime:
    """``as_of`` minus whole days: the start of a trailing window."""
    return to_datetime(as_of) - dt.timedelta(days=int(days))
