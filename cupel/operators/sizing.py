"""Size estimates read from the query plan without running a job, and tuning based on them."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cupel.session import size_shuffles
from cupel.sources.scratch import materialize

_CHEAP_PLAN_NODES = {"Project", "Filter", "Union", "LogicalRelation", "LocalRelation"}


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's source tables."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaf.stats().sizeInBytes()) for leaf in _scala_seq_to_list(leaves))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a DataFrame's source tables fit within the session's broadcast threshold.

    Spark estimates the size of a join as the product of its inputs, which is far too high for a
    DataFrame with one row per key.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def bytes_per_read_task(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless its plan only scans, projects, filters and unions tables."""
    stack = [rows._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in _CHEAP_PLAN_NODES:
            return materialize(rows)
        stack += _scala_seq_to_list(node.children())
    return rows


def with_sized_shuffles(df: DataFrame) -> DataFrame:
    """Ensure the session has enough shuffle partitions for a newly read table, and return it."""
    size_shuffles(df.sparkSession, input_bytes(df))
    return df


def _scala_seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
