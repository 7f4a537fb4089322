"""Top-N selection, deduplication and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.sources.scratch import materialize


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered in ``row_no``.

    Spark applies the limit within each input partition before the shuffle, so a hot key sends only
    ``limit`` rows per partition to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("row_no", row_number).filter(f"row_no <= {limit}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` descending, nulls last."""
    return top_per_key(df, keys, [F.desc(name) for name in order_by], 1).drop("row_no")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, numbered in ``row_no``, without a full sort."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global ``row_no`` starting at 1. ``order_by`` must not have ties.

    An unpartitioned window would send all rows to one task. To scale, the rows are instead range
    partitioned, numbered within each partition, and offset by the sizes of the earlier partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offsets_df = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - first + 1 AS _offset"
        )
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.select(*df.columns, F.expr("_serial + _offset AS row_no"))
