"""Column expressions over the free-text frequency of a series.

Frequency text is matched by lower-cased substring, so 'Weekly, Ending
Friday', ' Monthly ' and 'WEEKLY' all qualify.  NULL and '' never match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequencies refreshed by the daily job: quarterly or more frequent.
FREQUENT_WORDS = ["daily", "weekly", "biweekly", "monthly", "quarterly"]

# Days that must pass between two checks, by the first word found.
CHECK_INTERVALS = [("daily", 1), ("biweekly", 2), ("weekly", 1), ("monthly", 2), ("quarterly", 7)]
# The historical order tested 'weekly' before 'biweekly', so biweekly got 1.
CHECK_INTERVALS_LITERAL = [("daily", 1), ("weekly", 1), ("biweekly", 2), ("monthly", 2),
                           ("quarterly", 7)]
DEFAULT_CHECK_INTERVAL = 1

# Refresh priority classes: daily first, then (bi)weekly, monthly, quarterly.
PRIORITY_CLASSES = [("daily", 1), ("biweekly", 2), ("weekly", 2), ("monthly", 3), ("quarterly", 4)]


def _lower(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def is_frequent(col: Column | str) -> Column:
    """True when the text names a frequency of quarterly or more often; never NULL."""
    low = _lower(col)
    hit = F.lit(False)
    for word in FREQUENT_WORDS:
        hit = hit | low.contains(word)
    return F.coalesce(hit, F.lit(False))


def check_interval_days(col: Column | str, literal: bool = False) -> Column:
    """Days between checks for a frequency text (1 when nothing matches)."""
    low = _lower(col)
    table = CHECK_INTERVALS_LITERAL if literal else CHECK_INTERVALS
    expr = None
    for word, days in table:
        expr = F.when(low.contains(word), F.lit(days)) if expr is None else expr.when(
            low.contains(word), F.lit(days))
    return expr.otherwise(F.lit(DEFAULT_CHECK_INTERVAL)).cast("int")


def priority_class(col: Column | str) -> Column:
    """Refresh priority class 1-4 of a frequency text, NULL when not refreshed."""
    low = _lower(col)
    expr = None
    for word, cls in PRIORITY_CLASSES:
        expr = F.when(low.contains(word), F.lit(cls)) if expr is None else expr.when(
            low.contains(word), F.lit(cls))
    return expr.cast("int")

# Days between two observations a frequency promises, by the first word found;
# 'semiannual' and 'biweekly' are tested before the words they contain.
OBSERVATION_PERIODS = [("daily", 1), ("biweekly", 14), ("weekly", 7), ("monthly", 31),
                       ("quarterly", 92), ("semiannual", 183), ("annual", 366)]


def observation_period_days(col: Column | str) -> Column:
    """Expected days between observations for a frequency text; NULL when none matches."""
    low = _lower(col)
    expr = None
    for word, days in OBSERVATION_PERIODS:
        expr = F.when(low.contains(word), F.lit(days)) if expr is None else expr.when(
            low.contains(word), F.lit(days))
    return expr.cast("int")
