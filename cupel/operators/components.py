"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in few iterations even on long paths, and the neighbours of a high-degree node are only
aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import join_dimension
from cupel.operators.shapes import explode_records, record
from cupel.sources.scratch import repeat_until


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component; roots are omitted."""
    oriented = edges.filter(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    links = repeat_until(
        oriented.distinct(), lambda df: _small_star(_large_star(df)), _is_star_forest
    )
    return links.selectExpr("high AS node", "low AS root")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    relinked = join_dimension(links, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )
    return relinked.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min = join_dimension(links, _min_neighbours(links), ["high"])
    return with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node linked to a smaller node has no other edge."""
    endpoints = [
        record(node="high", hangs=F.lit(True)),
        record(node="low", hangs=F.lit(False)),
    ]
    by_node = links.select(explode_records(endpoints)).groupBy("node")
    node_flags = by_node.agg(F.expr("bool_or(hangs) AND count(*) > 1 AS is_tangled"))
    return node_flags.filter("is_tangled").isEmpty()
