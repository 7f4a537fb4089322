"""Helpers for operators that process DataFrames of full-text documents."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.merge import filter_new_keys
from cupel.sources.scratch import materialize

# Also limits any state an operator stores per task, such as range boundaries or file sizes.
_MAX_PARTITIONS = 50_000

_FILTER_BITS_PER_KEY = 32
# Limits a broadcast Bloom filter to about a million rows of two longs.
_MAX_FILTER_WORDS = 2**20


def whole_text(name: str) -> Column:
    """Read a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def make_temp_column_names(rows: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the DataFrame's columns."""
    existing_names = {name.lower() for name in rows.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    [name] = make_temp_column_names(rows, "record")
    rows = rows.withColumn(name, struct_col)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def get_shuffle_partitions(spark: SparkSession, wanted: float) -> int:
    """Return a shuffle partition count, raised to the session setting and capped at the maximum."""
    session_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(math.ceil(wanted), session_partitions), _MAX_PARTITIONS)


class BloomKeyFilter:
    """A size-bounded Bloom filter that prunes non-matching rows before a join's shuffle.

    There are no false negatives. Exceeding its capacity only raises the false positive rate.
    """

    def __init__(self, keys: DataFrame, column: str) -> None:
        self._words = min(
            math.ceil(keys.count() * _FILTER_BITS_PER_KEY / 64), _MAX_FILTER_WORDS
        )
        word_index, mask = self._place(F.col(column))
        bitmap = keys.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("set"))
        self._bitmap = materialize(bitmap) if self._words else None

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and rows whose key is null or definitely absent."""
        if self._bitmap is None:
            return rows.limit(0), rows
        word_col, bits_col = make_temp_column_names(rows, "word", "set")
        word_index, mask = self._place(key)
        bitmap = F.broadcast(self._bitmap.toDF(word_col, bits_col))
        joined = rows.join(bitmap, word_index == F.col(word_col), "left")
        may_match = F.isnotnull(key) & (
            F.coalesce(bits_col, F.lit(0)).bitwiseAND(mask) == mask
        )
        return tuple(
            joined.filter(cond).drop(word_col, bits_col)
            for cond in (may_match, ~may_match)
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        """Return the key's word index in the bitmap and its two-bit mask within that word."""
        hashes = (F.hash(key, F.lit(salt)) for salt in (1, 2))
        first_bit, second_bit = (
            F.call_function("shiftleft", F.expr("1L"), h) for h in hashes
        )
        return F.pmod(F.xxhash64(key), F.lit(self._words)), first_bit.bitwiseOR(
            second_bit
        )


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Perform an exact semi join on one column, shuffling keys but very few of the wide rows.

    A second Bloom filter stores the first filter's false positives. A row that passes only the
    first filter is a definite match, so only the few rows that pass both need to be joined.
    """
    key = F.col(column)
    keys_df = keys_df.select(key.cast(rows.schema[column].dataType))
    candidates, _ = BloomKeyFilter(keys_df, column).split(rows, key)
    false_positives = materialize(
        filter_new_keys(candidates.select(key).distinct(), keys_df, [column])
    )
    ambiguous, confirmed = BloomKeyFilter(false_positives, column).split(
        candidates, key
    )
    return confirmed.unionByName(ambiguous.join(keys_df, column, "left_semi"))
