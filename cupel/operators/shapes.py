"""Helpers for exploding rows, unioning DataFrames and creating small literal DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def record(**fields: Column | str) -> Column:
    """Build a struct with the given field names. String values are treated as column names."""
    struct_args = (
        arg for name, value in fields.items() for arg in (F.lit(name), value)
    )
    return F.named_struct(*struct_args)


def explode_records(records: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct, so one scan feeds several aggregations."""
    return F.inline(F.array(*records))


def optimization_barrier(column: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every downstream filter."""
    return F.explode(F.array(column))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid running Python tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def count_rows(dfs: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the ``row_count`` of each named DataFrame, including empty ones, in one shuffle."""
    spark = next(iter(dfs.values())).sparkSession
    zeros_df = create_literal_df(
        spark, [(name, 0) for name in dfs], f"{name_col} string, row_count int"
    )
    tagged_dfs = (
        df.select(F.lit(name).alias(name_col), F.lit(1).alias("row_count"))
        for name, df in dfs.items()
    )
    return (
        union_all([zeros_df, *tagged_dfs])
        .groupBy(name_col)
        .agg(F.sum("row_count").alias("row_count"))
    )
