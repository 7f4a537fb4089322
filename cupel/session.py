"""Spark session setup, with settings tuned for the library's jobs."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import SparkSession

# These settings do not affect results; any other session produces the same rows.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # API pages are large strings; the default 4,096-row batch would use hundreds of MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Capturing the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates several hundred classes, many of which are reused across models.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own artifacts, so streams and builds can share those compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LAST_SIZED_CONF = "spark.cupel.shuffle.lastSized"
_SIZING_LOCK = Lock()
_INPUT_BYTES_PER_PARTITION = 128 * 1024**2
# Above this limit, tracking shuffle blocks costs more than spilling does.
_MAX_PARTITIONS = 50_000


def build_session(
    name: str = "cupel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the recommended settings."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def size_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count to fit an input, unless the user has set it.

    AQE coalesces small partitions at run time, but never adds any to an aggregation or window.
    This is called for every table the library opens, so the largest table determines the count.
    """
    target_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    with _SIZING_LOCK:
        current_partitions = spark.conf.get(INITIAL_PARTITIONS, None)
        is_auto_sized = current_partitions in (
            None,
            spark.conf.get(_LAST_SIZED_CONF, None),
        )
        if is_auto_sized and target_partitions > int(
            current_partitions or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_LAST_SIZED_CONF, target_partitions)
            spark.conf.set(INITIAL_PARTITIONS, target_partitions)
