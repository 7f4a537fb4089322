"""Skew-resistant many-to-one joins used by all models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.shapes import optimization_barrier
from cupel.operators.sizing import fits_broadcast, materialize_if_expensive, input_bytes
from cupel.sources.scratch import materialize

# Session configs: the input size that enables hot key detection, and the row count above which a
# key is hot.
SALT_THRESHOLD_CONF = "spark.cupel.salt.fromBytes"
ROWS_PER_SALT_CONF = "spark.cupel.salt.rowsPerTask"
_DEFAULTS = {SALT_THRESHOLD_CONF: 2 * 1024**3, ROWS_PER_SALT_CONF: 1_000_000}

# Bounds the broadcast size. Any key past this limit has under 0.01% of the rows and goes through
# the regular join.
_MAX_HOT_KEYS = 10_000

# A table with one row per key, and its join key columns.
Dimension = tuple[DataFrame, Sequence[str]]


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``dimension`` that has one row per key; ``how`` is left or inner."""
    return join_dimensions(df, [(dimension, keys)], how)


def join_dimensions(
    df: DataFrame, dimensions: Sequence[Dimension], how: str = "left"
) -> DataFrame:
    """Join ``df`` to several dimensions in order. All join keys must already be in ``df``.

    Keys can be heavily skewed towards one requester, manager, placeholder email or null.
    The join strategy depends on the input sizes:

    - A dimension within the broadcast threshold is broadcast, so ``df`` is not shuffled.
    - If ``df`` is within it, its keys are broadcast so only matching dimension rows are shuffled.
    - Medium inputs use a regular join and rely on AQE to split skewed partitions.
    - Large inputs take one extra scan of the key columns to find the hot keys for all joins. AQE
      skew handling does not apply to every plan, and stragglers are expensive at that size.
    """
    shuffle_keys = [
        keys for dimension, keys in dimensions if not fits_broadcast(dimension)
    ]
    if shuffle_keys and _exceeds_salt_threshold(df):
        # A DataFrame derived from a large input may turn out to be small once materialized.
        df = materialize_if_expensive(df)
    is_small = bool(shuffle_keys) and fits_broadcast(df)
    hot_hashes = (
        _find_hot_key_hashes(df, shuffle_keys)
        if shuffle_keys and not is_small and _exceeds_salt_threshold(df)
        else None
    )

    joined = df
    for dimension, keys in dimensions:
        if keys not in shuffle_keys:
            dimension = F.broadcast(dimension)
        elif is_small:
            dimension = dimension.join(
                F.broadcast(df.select(*keys)), list(keys), "left_semi"
            )
        elif hot_hashes is not None:
            joined = _skew_join(hot_hashes, joined, dimension, keys, how)
            continue
        joined = joined.join(dimension, list(keys), how)
    return joined


def _find_hot_key_hashes(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Return the hashes of the join keys that have too many rows for a single task."""
    hashes = df.select(
        F.explode(F.array(*(F.xxhash64(*keys) for keys in key_sets))).alias("_hot")
    )
    hot_counts = (
        hashes.groupBy("_hot")
        .count()
        .filter(F.col("count") > _get_int_conf(df, ROWS_PER_SALT_CONF))
    )
    return materialize(
        hot_counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).select("_hot")
    )


def _skew_join(
    hot_hashes: DataFrame,
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join hot keys by broadcast and all other keys by shuffle.

    Rows with hot or null keys are salted so they spread across the shuffle without matching.
    """
    is_hot = F.xxhash64(*keys) == F.col("_hot")
    dimension = dimension.select(*keys, F.struct("*").alias("_match"))
    hot_dimension = dimension.join(F.broadcast(hot_hashes), is_hot, "left_semi").toDF(
        *keys, "_hot_match"
    )
    is_hot_or_null = F.expr(
        " OR ".join(["_hot IS NOT NULL", *(f"`{key}` IS NULL" for key in keys)])
    )
    # Derive the salt from the row contents so it is deterministic across task retries.
    salt = F.shiftrightunsigned(F.hash(F.struct("*").cast("string")), 1)
    joined = (
        df.join(F.broadcast(hot_hashes), is_hot, "left")
        .join(F.broadcast(hot_dimension), list(keys), "left")
        .withColumn("_salt", F.when(is_hot_or_null, salt).otherwise(-1))
        .join(
            dimension.withColumn("_salt", optimization_barrier(F.lit(-1))),
            [*keys, "_salt"],
            "left",
        )
        .withColumn("_match", F.coalesce("_hot_match", "_match"))
    )
    if how == "inner":
        joined = joined.filter("_match IS NOT NULL")
    attribute_names = (
        name for name in dimension.schema["_match"].dataType.names if name not in keys
    )
    attributes = (F.col("_match")[name].alias(name) for name in attribute_names)
    return joined.select("*", *attributes).drop("_hot", "_hot_match", "_salt", "_match")


def _exceeds_salt_threshold(df: DataFrame) -> bool:
    return input_bytes(df) >= _get_int_conf(df, SALT_THRESHOLD_CONF)


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
