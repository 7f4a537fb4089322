"""Profiling functions for exploring raw data before writing a model.

Each profile covers all columns of its input DataFrame in a single scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from cupel.functions.casts import read_timestamp
from cupel.operators.payloads import with_json_object
from cupel.operators.ranking import top_rows
from cupel.operators.shapes import create_literal_df, explode_records, record, union_all

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14
# Sketches are merged in two levels, so even a million scan tasks give a fan-in of about 1,000.
_MERGE_BUCKETS = 1024

_COLUMN_METADATA_SCHEMA = (
    "table_name string, column_name string, ordinal_position int, data_type string, "
    "numeric_precision int, numeric_scale int"
)


def completeness_counts(df: DataFrame) -> DataFrame:
    """Count the total, non-null and blank rows of each string column."""
    counts = (
        record(
            column_name=F.lit(name),
            total_rows=F.count("*"),
            non_null_rows=F.count(name),
            blank_rows=F.expr(f"count_if(trim(`{name}`) = '')"),
        )
        for name in df.columns
    )
    return df.select(explode_records(counts))


def time_ranges(df: DataFrame) -> DataFrame:
    """Return the min and max of each timestamp string column, both as strings and parsed.

    The two can disagree when a column mixes timestamp formats.
    """
    parsed_df = df.withColumns(
        {f"{name}_time": read_timestamp(F.col(name)) for name in df.columns}
    )
    ranges = (
        record(
            column_name=F.lit(name),
            min_text=F.min(name),
            max_text=F.max(name),
            min_time=F.min(f"{name}_time"),
            max_time=F.max(f"{name}_time"),
        )
        for name in df.columns
    )
    return parsed_df.select(explode_records(ranges))


def value_counts(df: DataFrame) -> DataFrame:
    """Count the rows per distinct value of each column, including nulls."""
    unpivoted_df = df.unpivot([], df.columns, "field", "field_value")
    return unpivoted_df.groupBy("field", "field_value").agg(F.count("*").alias("cnt"))


def top_duplicate_keys(df: DataFrame, key: str, limit: int = 20) -> DataFrame:
    """Return the most frequently duplicated values of ``key`` with their row counts."""
    duplicates = (
        df.groupBy(key).agg(F.count("*").alias("occurrences")).filter("occurrences > 1")
    )
    return top_rows(duplicates, [F.desc("occurrences"), F.asc_nulls_first(key)], limit)


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Estimate the distinct count of each column. Only fixed-size HLL sketches are shuffled."""
    # Hash the values first, because the sketch ignores empty strings.
    hashed_df = df.withColumns(
        {c: F.when(F.isnotnull(c), F.xxhash64(c)) for c in df.columns}
    )
    sketches = (
        record(rows=F.count(name), sketch=F.hll_sketch_agg(name, _SKETCH_BITS)).alias(
            name
        )
        for name in df.columns
    )
    partial_sketches = _with_merge_bucket(hashed_df).groupBy("merger").agg(*sketches)
    estimates = (
        record(
            column_name=F.lit(name),
            non_null_rows=F.zeroifnull(F.sum(f"{name}.rows")),
            approx_distinct=F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch")),
        )
        for name in df.columns
    )
    return partial_sketches.select(explode_records(estimates))


def frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return every value found in at least a ``min_support`` fraction of a column's non-null rows.

    Values just below the threshold may also be returned. The sketch is sized to keep the error
    of each frequency within a fifth of ``min_support``, so filtering at three quarters of
    ``min_support`` produces no false negatives.
    """
    max_tracked = int(15 / min_support)
    top_k = f"approx_top_k_estimate(sketch, {int(2 / min_support)})"
    values_df = df.unpivot([], df.columns, "field", "field_value").filter(
        "field_value IS NOT NULL"
    )
    return (
        _with_merge_bucket(values_df)
        .groupBy("field", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(field_value, {max_tracked}) AS sketch"),
            F.count("*").alias("non_null_rows"),
        )
        .groupBy("field")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("non_null_rows").alias("non_null_rows"),
        )
        .selectExpr(
            "field", f"inline({top_k}) AS (field_value, approx_count)", "non_null_rows"
        )
        .filter(F.col("approx_count") >= 0.75 * min_support * F.col("non_null_rows"))
    )


def payload_keys(
    df: DataFrame, time_col: str, modelled_keys: Sequence[str]
) -> DataFrame:
    """List top-level JSON payload keys, when each was first and last seen, and if it is modelled."""
    parsed_df = with_json_object(df, "_airbyte_data", "map<string, string>", "payload")
    return (
        parsed_df.select(
            time_col,
            F.explode(F.array_distinct(F.map_keys("payload"))).alias("field_name"),
        )
        .groupBy("field_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
        )
        .withColumn("is_modelled", F.col("field_name").isin(*modelled_keys))
    )


def column_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a data dictionary with each column's type, non-null count and maximum string length."""
    metadata_rows, stats_dfs = [], []
    for table, df in tables.items():
        column_stats = []
        for position, field in enumerate(df.schema, start=1):
            dtype = field.dataType
            quoted_name = "`" + field.name.replace("`", "``") + "`"
            precision_scale = (
                (dtype.precision, dtype.scale)
                if isinstance(dtype, DecimalType)
                else (None, None)
            )
            type_name = dtype.simpleString().split("<")[0].split("(")[0]
            metadata_rows.append(
                (table, field.name, position, type_name, *precision_scale)
            )
            max_length_sql = (
                f"max(length({quoted_name}))"
                if isinstance(dtype, StringType)
                else "int(NULL)"
            )
            column_stats.append(
                F.expr(
                    f"struct({position} AS ordinal_position, count(*) AS row_count, "
                    f"count({quoted_name}) AS non_null_count, {max_length_sql} AS max_length)"
                )
            )
        stats_dfs.append(
            df.select(explode_records(column_stats)).withColumn(
                "table_name", F.lit(table)
            )
        )
    metadata_df = create_literal_df(
        stats_dfs[0].sparkSession, metadata_rows, _COLUMN_METADATA_SCHEMA
    )
    joined_df = union_all(stats_dfs).join(
        F.broadcast(metadata_df), ["table_name", "ordinal_position"]
    )
    return joined_df.select(
        *metadata_df.columns, "row_count", "non_null_count", "max_length"
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("merger", F.spark_partition_id() % _MERGE_BUCKETS)
