"""Stored series of any frequency brought onto one calendar grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Period in which a series should have a value, by the first word that its frequency contains:
# 0 stands for a week from Monday, other numbers for so many months.
EXPECTED_PERIODS = [("biweekly", 1), ("daily", 0), ("weekly", 0), ("monthly", 1), ("quarterly", 3), ("semiannual", 6),
                    ("annual", 12)]
A_MONDAY = "1970-01-05"


def yearly_changes(values: DataFrame) -> DataFrame:
    """series_id, month, observations, value, year_ratio for every series and month that holds a value.

    ``value`` is the month's mean and ``year_ratio`` that mean over the one a year
    earlier, NULL when the month a year earlier has no row or a mean of 0.
    Observations are averaged per task before the shuffle; the year before is
    found among the series' months.
    """
    month = F.trunc("date", "month").alias("month")
    months = (values.filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("series_id", month)
              .agg(F.count("value").alias("observations"), F.avg("value").alias("value")))
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("series_id").orderBy(number).rangeBetween(-12, -12)
    ratio = F.col("value") / F.nullif(F.first("value").over(year_before), F.lit(0.0))
    return months.withColumn("year_ratio", ratio)


def monthly_panel(values: DataFrame, metadata: DataFrame) -> DataFrame:
    """The yearly changes of every series with its title, frequency and units.

    NULL and NaN are no values and months are not filled, so a quarterly series
    has one row per quarter.
    """
    return (yearly_changes(values)
            .join(metadata.select("series_id", "title", "frequency", "units"), "series_id", "left")
            .select("series_id", "month", "title", "frequency", "units", "observations", "value", "year_ratio"))


def _period_number(date: str, months: Column) -> Column:
    month = (F.year(date) * 12 + F.month(date) - 1) / F.when(months > 0, months)
    return F.floor(F.coalesce(month, F.datediff(date, F.lit(A_MONDAY)) / 7)).cast("int")


def _first_day(number: Column, months: Column) -> Column:
    month = number * months
    return F.when(months > 0, F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1))).otherwise(
        F.date_add(F.lit(A_MONDAY), number * 7))


def observation_gaps(values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Stretches of periods without a value between two periods that have one.

    A period follows from the series' frequency; series whose frequency names
    none give no row.  ``empty_rows`` counts the stored rows in a gap, all
    NULL or NaN: with none, the store knows nothing of these periods.  Rows are
    counted per period first, so windows hold a series' periods, not its rows.
    """
    low = F.lower("frequency")
    months = F.coalesce(*[F.when(low.contains(word), F.lit(size)) for word, size in EXPECTED_PERIODS])
    series = metadata.select("series_id", months.alias("months")).where(F.col("months").isNotNull())
    there = F.col("value").isNotNull() & ~F.isnan("value")
    periods = (values.join(series, "series_id").groupBy("series_id", "months", _period_number("date", F.col("months")).alias("period"))
               .agg(F.count_if(there).alias("filled"), F.count_if(~there).alias("empty")))
    order = Window.partitionBy("series_id").orderBy("period")
    empties = F.sum(F.when(F.col("filled") == 0, F.col("empty")).otherwise(0)).over(order)
    filled = periods.withColumn("empties", empties).where(F.col("filled") > 0)
    gaps = filled.select("series_id", "months", "period", F.lag("period").over(order).alias("before"),
                         (F.col("empties") - F.lag("empties").over(order)).alias("empty_rows"))
    return gaps.where(F.col("period") - F.col("before") > 1).select(
        "series_id", _first_day(F.col("before") + 1, F.col("months")).alias("gap_start"),
        F.date_sub(_first_day(F.col("period"), F.col("months")), 1).alias("gap_end"),
        (F.col("period") - F.col("before") - 1).cast("bigint").alias("periods"), "empty_rows")
