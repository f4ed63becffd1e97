"""The date and time-of-day dimensions.

Both use natural keys, so the fact table derives its keys directly without a join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import minute_of_day

FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2030, 12, 31)
MINUTES_PER_DAY = 24 * 60
SUNDAY, SATURDAY = 1, 7


def date_key(date_col: Column | str) -> Column:
    """Return the date dimension key: the date itself, or null outside the calendar range."""
    date_col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.when(date_col.between(FIRST_DAY, LAST_DAY), date_col)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, or null outside the calendar range."""
    return F.trunc(date_key(date_col), "month")


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.dayofweek(date_col).isin(SATURDAY, SUNDAY)


def time_key(timestamp_col: Column | str) -> Column:
    """Return the time dimension key: the timestamp's UTC minute, formatted as ``HH:mm:00``."""
    return time_attributes(minute_of_day(timestamp_col))["time_key"]


def time_attributes(minutes: Column) -> dict[str, Column]:
    """Derive the time dimension columns from the number of minutes since midnight."""
    hour, minute = F.floor(minutes / 60), minutes % 60
    hh, mm = (F.lpad(part.cast("string"), 2, "0") for part in (hour, minute))
    return {
        "time_key": F.concat(hh, F.lit(":"), mm, F.lit(":00")),
        "hour": hour,
        "minute": minute,
        "bucket_15min": F.floor(minute / 15),
    }


def date_dimension(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Generate one row per day. Weeks start on Sunday; days before the year's first Sunday are week 0."""
    date_col = F.col("date_key")
    date_parts = {
        "day": F.dayofmonth(date_col),
        "week": F.floor((F.dayofyear(date_col) + 7 - F.dayofweek(date_col)) / 7),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
        "year": F.year(date_col),
        "day_of_week": F.dayofweek(date_col),
    }
    return (
        spark.range(0, (last - first).days + 1, numPartitions=1)
        .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_key"))
        .withColumns({name: part.cast("bigint") for name, part in date_parts.items()})
        .withColumn("is_weekend", is_weekend(date_col))
    )


def time_dimension(spark: SparkSession) -> DataFrame:
    """Generate one row per minute of the day. ``bucket_15min`` is the quarter of the hour, 0 to 3."""
    minutes_df = spark.range(0, MINUTES_PER_DAY, numPartitions=1)
    return minutes_df.withColumns(time_attributes(F.col("id"))).drop("id")


CALENDAR_DIMENSIONS = {"dim_date": date_dimension, "dim_time": time_dimension}
