"""Byte-balanced sharding by histogram sort, using only built-in Spark functions.

Each pass computes exact row and byte counts below a set of probe keys. New probes are added only
where a splitter is not yet within tolerance of its target. These passes read only keys and sizes;
the full rows are shuffled once, after the splitters are final.

A shard is too large for one task, so additional splitters divide it into ranges. The histogram
gives the row offset of each range, so every task can number its rows independently.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.frames import make_temp_column_names, get_shuffle_partitions
from cupel.sources.scratch import materialize

# The sort key is a hash of the text followed by this many bits of a hash of the id. Duplicate
# texts therefore sort together, but a splitter can still fall between them.
_ID_BITS = 23
_KEY_BITS = 63

_PROBES_PER_CELL = 32
_RANGE_TOLERANCE = 0.25


@dataclass(frozen=True)
class _HistogramBin:
    """The minimum key, maximum key, row count and byte size between two adjacent probes."""

    least: int
    most: int
    rows: int
    size: int

    @property
    def is_one_group(self) -> bool:
        return self.least >> _ID_BITS == self.most >> _ID_BITS

    def probes(self) -> set[int]:
        """Return evenly spaced keys in the bin, splitting duplicate texts only as a last resort."""
        shift = 0 if self.is_one_group else _ID_BITS
        low = self.least >> shift
        span = (self.most >> shift) - (self.least >> shift)
        steps = range(_PROBES_PER_CELL)
        return {(low + 1 + span * step // _PROBES_PER_CELL) << shift for step in steps}


@dataclass(frozen=True)
class _SplitTarget:
    """A splitter's target byte offset, its tolerance, and the largest group size to keep intact."""

    size: float
    slack: float
    whole_group: float = 0


@dataclass(frozen=True, order=True)
class _Splitter:
    """The last key below a boundary, and the number of rows below it."""

    key: int
    rows: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    tolerance: float = 0.001,
    max_group_share: float = 0.1,
    range_bytes: int = 256 * 2**20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add or replace ``size``, ``shard`` and ``slot`` (a gapless, 0-based index within the shard).

    ``size`` is the UTF-8 byte length of the text plus one for a separator; null text counts as
    empty. Row order is pseudo-random and independent of the input partitioning. Each output
    partition holds consecutive, sorted slots of one shard, up to about ``range_bytes``.

    Each boundary is within ``tolerance`` (a fraction of the shard size) of its ideal offset, or
    else at the nearer end of an unsplittable unit: a single text of any length, or a group of
    duplicate texts up to ``max_group_share`` of a shard. Larger groups are split by id. Rows with
    the same text and id, including nulls, tie and get adjacent slots. Small inputs may leave shards
    empty, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    size = F.octet_length(content).cast("long") + 1
    text_hash = F.shiftrightunsigned(F.xxhash64(content), 64 - _KEY_BITS + _ID_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _ID_BITS)
    key = F.shiftleft(text_hash, _ID_BITS).bitwiseOR(id_hash)

    keyed_df = materialize(docs.select(key.alias("key"), size.alias("size")))
    bins = _refine_histogram(keyed_df, [_HistogramBin(0, 2**_KEY_BITS - 1, 0, 0)])
    total_bytes = sum(bin_.size for bin_ in bins)
    # This bounds the number of splitters, and therefore the probe count and histogram size.
    ranges_per_shard = math.ceil(
        get_shuffle_partitions(docs.sparkSession, total_bytes / range_bytes)
        / num_shards
    )
    bytes_per_shard = total_bytes / num_shards
    bytes_per_range = total_bytes / num_shards / ranges_per_shard
    shard_targets = [
        _SplitTarget(
            i * bytes_per_shard,
            tolerance * bytes_per_shard,
            max_group_share * bytes_per_shard,
        )
        for i in range(1, num_shards)
    ]
    range_targets = [
        _SplitTarget(i * bytes_per_range, _RANGE_TOLERANCE * bytes_per_range)
        for i in range(num_shards * ranges_per_shard)
        if i % ranges_per_shard
    ]
    splitters = _find_splitters(keyed_df, bins, [*shard_targets, *range_targets])

    range_starts = sorted({_Splitter(-1, 0), *splitters.values()})
    shard_starts = sorted([0, *(splitters[target].rows for target in shard_targets)])
    shard_by_range = [
        bisect_right(shard_starts, start.rows) - 1 for start in range_starts
    ]
    slot_offsets = [
        start.rows - shard_starts[shard]
        for start, shard in zip(range_starts, shard_by_range)
    ]

    key_col, range_col = make_temp_column_names(docs, "key", "range")
    range_id = _count_below([start.key for start in range_starts[1:]], F.col(key_col))
    assigned_df = docs.withColumn(key_col, key).withColumn(range_col, range_id)
    range_window = Window.partitionBy(range_col).orderBy(key_col, doc_id, text)
    new_columns = {
        "size": size,
        "shard": _long_array_literal(shard_by_range)[F.col(range_col)].cast("int"),
        "slot": _long_array_literal(slot_offsets)[F.col(range_col)]
        + F.row_number().over(range_window)
        - 1,
    }
    repartitioned_df = assigned_df.repartitionById(len(range_starts), range_col)
    return repartitioned_df.withColumns(new_columns).drop(key_col, range_col)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write ``assign_shards`` output to a new folder, partitioned by shard, without a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _find_splitters(
    keyed_df: DataFrame, bins: list[_HistogramBin], targets: Sequence[_SplitTarget]
) -> dict[_SplitTarget, _Splitter]:
    """Refine the bins containing unresolved targets until each has an acceptable bin edge."""
    splitters = {} if bins else dict.fromkeys(targets, _Splitter(-1, 0))
    while pending := [target for target in targets if target not in splitters]:
        cumulative_bytes = [0, *accumulate(bin_.size for bin_ in bins)]
        cumulative_rows = [0, *accumulate(bin_.rows for bin_ in bins)]
        bins_to_refine = set()
        for target in pending:
            bin_index = bisect_right(cumulative_bytes, target.size) - 1
            bin_ = bins[bin_index]
            error, edge = min(
                (abs(cumulative_bytes[i] - target.size), i)
                for i in (bin_index, bin_index + 1)
            )
            keep_intact = (
                _is_single_group(bins, bin_index) and bin_.size <= target.whole_group
            )
            if error <= target.slack or keep_intact or bin_.least == bin_.most:
                splitters[target] = _Splitter(
                    bins[edge - 1].most if edge else -1, cumulative_rows[edge]
                )
            else:
                bins_to_refine.add(bin_)
        if bins_to_refine:
            refined_bins = [
                *(bin_ for bin_ in bins if bin_ not in bins_to_refine),
                *_refine_histogram(keyed_df, bins_to_refine),
            ]
            bins = sorted(refined_bins, key=lambda bin_: bin_.least)
    return splitters


def _is_single_group(bins: Sequence[_HistogramBin], index: int) -> bool:
    """Return whether a bin contains all rows for one text hash and no other rows."""
    text_hash = bins[index].least >> _ID_BITS
    in_previous_bin = index > 0 and bins[index - 1].most >> _ID_BITS == text_hash
    in_next_bin = (
        index + 1 < len(bins) and bins[index + 1].least >> _ID_BITS == text_hash
    )
    return bins[index].is_one_group and not (in_previous_bin or in_next_bin)


def _refine_histogram(
    keyed_df: DataFrame, bins: Iterable[_HistogramBin]
) -> list[_HistogramBin]:
    """Subdivide the given bins in a single pass, using map-side partial aggregation."""
    edges = sorted(edge for bin_ in bins for edge in (bin_.least - 1, bin_.most))
    probes = sorted({*edges, *(probe - 1 for bin_ in bins for probe in bin_.probes())})
    histogram_df = (
        keyed_df.filter(_count_below(edges, F.col("key")) % 2 == 1)
        .groupBy(_count_below(probes, F.col("key")).alias("cell"))
        .agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
    )
    return [_HistogramBin(*row[1:]) for row in sorted(histogram_df.collect())]


def _count_below(bounds: Sequence[int], key: Column) -> Column:
    """Count the sorted ``bounds`` that are less than ``key``, using binary search."""
    bounds_array = _long_array_literal(bounds)
    steps = _long_array_literal(
        [2**power for power in reversed(range(len(bounds).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        next_count = (count + step).cast("int")
        return F.when(F.get(bounds_array, next_count - 1) < key, next_count).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from JSON, so it is a single plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")
