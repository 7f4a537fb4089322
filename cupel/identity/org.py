"""The org hierarchy derived from the directory's manager fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.hierarchy import sum_descendants, resolve_roots
from cupel.sources.scratch import materialize

_HIERARCHY_EXPRS = ("ms_graph_id AS node", "manager_ms_graph_id AS parent")


def resolve_reporting_lines(staff: DataFrame) -> DataFrame:
    """Resolve the root and depth of each person's management chain, flagging cycles."""
    return resolve_roots(materialize(staff.selectExpr(*_HIERARCHY_EXPRS))).selectExpr(
        "node AS ms_graph_id",
        "parent AS manager_ms_graph_id",
        "CASE WHEN in_loop THEN 'in_cycle' WHEN top IS NULL THEN 'under_cycle' ELSE 'rooted' END"
        " AS line_status",
        "top AS top_ms_graph_id",
        "int(depth) AS depth",
    )


def roll_up_by_manager(staff: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Aggregate headcount and ``measures`` over each manager's direct and indirect reports."""
    nodes = materialize(
        staff.selectExpr(
            *_HIERARCHY_EXPRS,
            "1L AS total_reports",
            "bigint(is_active) AS active_reports",
            *measures
        )
    )
    direct_counts = (
        nodes.filter("parent != node")
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count("*").alias("direct_reports"))
    )
    totals = sum_descendants(nodes, ["total_reports", "active_reports", *measures])
    return direct_counts.join(totals, "node").withColumnRenamed("node", "ms_graph_id")
