"""Daily time series operators. Inputs have one row per day and key, which bounds window sizes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.times import date_literal


def cumulative_daily_sum(
    value_col: str, day_col: str, keys: Sequence[str] = ()
) -> Column:
    """Return the running total of ``value_col`` per key, up to and including each row's day."""
    window = Window.partitionBy(*keys).orderBy(day_col)
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def fill_missing_days(
    daily: DataFrame,
    day_col: str,
    end_date: date,
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fill date gaps so each key has one row per day, from its first day through ``end_date``.

    Later days are dropped. On added days the ``carry`` columns are forward-filled and the others
    are null. Each row is exploded over the gap that follows it, which avoids a calendar join.
    """
    last_day = date_literal(end_date)
    next_day = F.lead(day_col).over(Window.partitionBy(*keys).orderBy(day_col))
    is_original = F.col("_day") == F.col(day_col)
    columns_to_null = [
        name for name in daily.columns if name not in (day_col, *keys, *carry)
    ]
    return (
        daily.filter(F.col(day_col) <= last_day)
        .withColumn("_until", F.coalesce(F.date_sub(next_day, 1), last_day))
        .withColumn("_day", F.explode(F.sequence(day_col, "_until")))
        .withColumns(
            {name: F.when(is_original, F.col(name)) for name in columns_to_null}
        )
        .withColumn(day_col, F.col("_day"))
        .drop("_until", "_day")
    )
