"""Skew-resistant window operations over time-ordered rows.

A plain window sends all rows of a hot key to one task. These operators split each key into hourly
buckets and process them independently. Only the boundary rows (the first and last of each bucket)
are combined across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.operators.shapes import explode_records, record


def running_sum(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add the cumulative sum per key as ``running_<value_col>``.

    ``time_col`` must be non-null and unique within each key.
    """
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    sum_col = f"running_{value_col}"
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy(time_col)
    bucket_total = F.when(F.col("_is_last"), F.col(sum_col)).otherwise(0)
    return (
        _mark_bucket_boundaries(
            _with_hour_bucket(df, time_col), bucket_window, time_col
        )
        .withColumn(sum_col, F.sum(value_col).over(bucket_window))
        .withColumn("_before", F.sum(bucket_total).over(boundary_window) - bucket_total)
        .withColumn(sum_col, F.col(sum_col) + F.first("_before").over(bucket_window))
        .drop("_slice", "_inside", "_is_last", "_before")
    )


def collapse_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``value_col`` into one row.

    Each run spans ``time_col`` to ``until`` and has a 1-based ``run_no`` and the ``previous``
    value. Among rows with the same timestamp, the last by ``tiebreakers`` is kept. Only the first
    row and the value changes of each bucket remain after the first shuffle.
    """
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(time_col, *tiebreakers)
    changes_df = (
        _with_hour_bucket(df, time_col)
        .withColumn("_next", F.lead(time_col).over(bucket_window))
        .filter(~F.col("_next").eqNullSafe(F.col(time_col)))
        .withColumn("previous", F.lag(value_col).over(bucket_window))
        .filter(~F.col("previous").eqNullSafe(F.col(value_col)))
    )
    bucket_window, boundary_window = (
        Window.partitionBy(*keys, c).orderBy(time_col) for c in ("_slice", "_inside")
    )
    run_columns = {
        "until": F.lead(time_col).over(bucket_window),
        "run_no": F.row_number().over(bucket_window),
    }

    # The first row of a bucket may just continue the last run of the previous bucket.
    is_continuation = F.col("previous").eqNullSafe(F.col(value_col))
    first_change = F.when(is_continuation, F.col("until")).otherwise(F.col(time_col))
    boundary_window_sql = f"PARTITION BY {', '.join(keys)}, _inside ORDER BY {time_col}"
    next_change = F.expr(
        f"lead(_first_change) IGNORE NULLS OVER ({boundary_window_sql})"
    )
    bucket_run_count = F.when(F.col("_is_last"), F.col("run_no")).otherwise(0)
    run_offset = (
        F.sum(bucket_run_count - is_continuation.cast("int")).over(boundary_window)
        - bucket_run_count
    )
    return (
        _mark_bucket_boundaries(changes_df, bucket_window, time_col)
        .withColumns(run_columns)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(value_col).over(boundary_window))
        )
        .withColumn("_first_change", first_change)
        .withColumns({"until": F.coalesce("until", next_change), "_before": run_offset})
        .withColumn("run_no", F.col("run_no") + F.first("_before").over(bucket_window))
        .filter(~is_continuation)
        .select(*keys, "run_no", value_col, time_col, "until", "previous")
    )


def trailing_window_counts(
    df: DataFrame, key: str, time_col: str, hours: int, output_col: str
) -> DataFrame:
    """For each distinct non-null key and time, count the key's rows in ``[time - hours, time)``.

    Each row contributes +1 at its timestamp and -1 ``hours`` later, so the count is a running sum
    and needs no self-join.
    """
    expiry = F.expr(f"`{time_col}` + INTERVAL {hours} HOURS")
    deltas = [record(at=time_col, change=F.lit(1)), record(at=expiry, change=F.lit(-1))]
    changes_df = (
        df.dropna(subset=[key, time_col])
        .select(key, explode_records(deltas))
        .groupBy(key, "at")
        .agg(F.sum("change").alias("change"), F.expr("bool_or(change > 0) AS occurs"))
    )
    return (
        running_sum(changes_df, [key], "at", "change")
        .filter("occurs")
        .select(
            key,
            F.col("at").alias(time_col),
            F.expr("running_change - change").alias(output_col),
        )
    )


def _with_hour_bucket(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(
        "_slice", F.unix_date(F.to_date(time_col)) * 24 + F.hour(time_col)
    )


def _mark_bucket_boundaries(
    df: DataFrame, bucket_window: WindowSpec, time_col: str
) -> DataFrame:
    """Add ``_is_last`` and the window partition key ``_inside``.

    ``_inside`` is the bucket id for interior rows and null for boundary rows, so all boundary rows
    of a key fall into the same window partition.
    """
    is_first, is_last = (
        F.isnull(offset_fn(time_col).over(bucket_window))
        for offset_fn in (F.lag, F.lead)
    )
    interior_bucket = F.when(~is_first & ~is_last, F.col("_slice"))
    return df.withColumns({"_is_last": is_last, "_inside": interior_bucket})
