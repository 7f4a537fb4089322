"""Approximate nearest neighbour search using shifted space-filling curves.

Vectors are range-partitioned and sorted along several Hilbert curves. Each query scans a window of
positions around its own on each curve; the top candidates are merged and ranked by exact distance.
The required window size depends on the data, so it is calibrated: a brute-force search finds the
true neighbours of sample queries, and the smallest window that reaches the target recall is used.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import iter_key_runs
from cupel.llm.hilbert import ShiftedHilbertCurves
from cupel.operators.joins import join_dimension
from cupel.operators.ranking import number_rows, top_per_key
from cupel.operators.shapes import record
from cupel.sources.scratch import materialize

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 256
# Composite key that distinguishes rows with the same id but different vectors.
_ROW_KEY = ["id", "digest"]


@dataclass(frozen=True)
class WindowCalibration:
    """A window size, in positions on each side, and its measured recall on the trial queries."""

    window: int
    recall: float


class CurveIndex:
    """An index of each vector's position on each curve, materialized in scratch storage.

    ``is_query`` selects the rows that ``search`` returns neighbours for (all rows by default).
    The curve grids are fitted on at most ``sample_rows`` vectors, but every valid row is indexed.

    A row is excluded if its id is null, or if its vector is null, empty, all zeros, has a null or
    non-finite component, or is not of the most common length. Identical vectors are ordered by id,
    so any number of duplicates can be distributed across tasks. No other columns are read.
    """

    def __init__(
        self,
        vectors: DataFrame,
        is_query: Column | None = None,
        *,
        curves: int = 8,
        dimensions: int = 16,
        sample_rows: int = 4096,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        seed: int = 0,
    ) -> None:
        query_flag = (
            F.lit(True) if is_query is None else F.coalesce(is_query, F.lit(False))
        )
        selected_df = vectors.select(F.col(vec_id).cast("long"), vector, query_flag)
        valid_df = _filter_valid_vectors(selected_df.toDF("id", "vector", "is_query"))
        self._rows = valid_df.withColumn("digest", F.xxhash64("vector"))
        sample = (
            self._rows.orderBy(F.xxhash64("id"), "vector").limit(sample_rows).toArrow()
        )
        sample_matrix = (
            _to_matrix(sample["vector"].combine_chunks())
            if len(sample)
            else np.ones((1, 1))
        )
        hilbert_curves = ShiftedHilbertCurves(sample_matrix, curves, dimensions, seed)

        @F.arrow_udf("array<long>")
        def compute_curve_keys(batch: pa.Array) -> pa.Array:
            return pa.array(
                list(hilbert_curves.keys(_to_matrix(batch))), pa.list_(pa.int64())
            )

        keyed_df = self._rows.select(
            "*", F.posexplode_outer(compute_curve_keys("vector")).alias("curve", "key")
        )
        self._size = self._rows.count()
        self._entries = number_rows(
            keyed_df.drop("vector"), ["curve", "key", *_ROW_KEY]
        )

    def calibrate(
        self, k: int, recall: float = 0.95, trial_queries: int = 256
    ) -> WindowCalibration:
        """Find the smallest window that reaches the target ``recall`` at ``k`` on trial queries."""
        queries = self._rows.filter("is_query").orderBy(F.xxhash64("id"), "vector")
        ground_truth = materialize(
            self._brute_force(queries.limit(trial_queries).toArrow(), k)
        )
        query_positions = self._entries.selectExpr(
            "id AS query_id", "curve", "row_no AS origin"
        )
        neighbour_positions = self._entries.selectExpr(
            "id AS vec_id", "curve", "row_no"
        )
        origins = query_positions.join(F.broadcast(ground_truth), "query_id").groupBy(
            "query_id", "vec_id", "curve"
        )
        origins = origins.agg(F.min("origin").alias("origin"))
        pairs = neighbour_positions.join(
            F.broadcast(origins), ["vec_id", "curve"]
        ).groupBy("query_id", "vec_id")
        gaps = sorted(
            row[-1] for row in pairs.agg(F.expr("min(abs(row_no - origin))")).collect()
        )
        if not gaps:
            return WindowCalibration(k, 1.0)
        window = max(k, gaps[math.ceil(recall * len(gaps)) - 1])
        return WindowCalibration(window, sum(gap <= window for gap in gaps) / len(gaps))

    def search(self, k: int, window: int, block_rows: int = 4096) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within its windows.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the
        double-precision Euclidean distance, with ties broken by ascending id. A query never matches
        its own id. Rows that share an id count as one query and one neighbour, using their minimum
        distance. A query with fewer than ``k`` candidates returns all of them, and empty input
        produces empty output.

        Each task keeps one curve block in memory and streams the queries whose windows overlap it.
        """
        curve_start = F.col("curve").cast("long") * self._size + 1
        low = F.greatest(F.col("row_no") - window, curve_start)
        high = F.least(F.col("row_no") + window, curve_start + self._size - 1)
        overlapping_blocks = F.sequence(
            F.floor(low / block_rows), F.floor(high / block_rows)
        )
        query_entries = F.transform(
            overlapping_blocks,
            lambda block: record(block=block, asks=F.lit(1), low=low, high=high),
        )
        index_entry = F.expr(
            f"(row_no DIV {block_rows} AS block, 0 AS asks, row_no AS low, row_no AS high)"
        )
        block_entries = F.when(
            F.col("is_query"), F.array_append(query_entries, index_entry)
        ).otherwise(F.array(index_entry))
        vectors = top_per_key(self._rows, _ROW_KEY, _ROW_KEY, 1).select(
            *_ROW_KEY, "vector"
        )
        candidates = (
            join_dimension(self._entries, vectors, _ROW_KEY, "inner")
            .select(F.inline(block_entries), "id", "vector")
            .repartition("block")
            .sortWithinPartitions("block", "asks", "low")
            .mapInArrow(lambda batches: _search_blocks(batches, k), _RESULT_SCHEMA)
        )
        return _merge(candidates, k)

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_batch in queries.combine_chunks().to_batches(
                    _QUERY_BATCH_SIZE
                ):
                    yield _top_k_in_windows(
                        query_batch, batch, [slice(None)] * len(query_batch), k
                    )

        return _merge(self._rows.mapInArrow(scan_partition, _RESULT_SCHEMA), k)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column | None = None,
    k: int = 10,
    recall: float = 0.95,
    **options,
) -> DataFrame:
    """Build a ``CurveIndex`` with the given ``options``, calibrate its window, and search it."""
    index = CurveIndex(vectors, is_query, **options)
    calibration = index.calibrate(k, recall)
    logger.info("Searching with %s", calibration)
    return index.search(k, calibration.window)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    most_common_length = length_counts.agg(
        F.expr("max_by(length, (count, length))")
    ).first()[0]
    return valid_df.filter(F.size("vector") == (most_common_length or 0))


def _merge(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    deduplicated_df = pairs.agg(F.min("score").alias("score"))
    ranked_df = top_per_key(deduplicated_df, ["query_id"], ["score", "vec_id"], k)
    return ranked_df.selectExpr("query_id", "row_no AS rank", "vec_id", "score")


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    block = None
    for (_, is_query), runs in groupby(
        iter_key_runs(batches, ["block", "asks"]), lambda run: run[0]
    ):
        if not is_query:
            block = pa.concat_batches([rows for _, rows in runs])
            continue
        block_start = block["low"][0].as_py()
        for _, queries in runs:
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                query_batch = queries[start : start + _QUERY_BATCH_SIZE]
                bounds = zip(
                    query_batch["low"].to_pylist(), query_batch["high"].to_pylist()
                )
                windows = [
                    slice(max(low - block_start, 0), high - block_start + 1)
                    for low, high in bounds
                ]
                yield _top_k_in_windows(query_batch, block, windows, k)


def _top_k_in_windows(
    queries: pa.RecordBatch, rows: pa.RecordBatch, windows: list[slice], k: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest neighbours within its window of ``rows``.

    A matrix product shortlists candidates, with a tolerance for rounding error. They are then
    reranked by exact distance, computed from element-wise differences.
    """
    query_matrix = _to_matrix(queries["vector"])
    row_matrix = _to_matrix(rows["vector"])
    ids = rows["id"].to_numpy()
    squared_norms = np.einsum("ij,ij->i", row_matrix, row_matrix)
    # Leave room on the shortlist for the query's own row and for duplicate ids.
    max_rank = k + len(ids) - len(np.unique(ids))
    approx_scores = squared_norms - 2 * query_matrix @ row_matrix.T
    max_squared_norm = squared_norms.max()
    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query_vector, estimates, window in zip(
        queries["id"].to_pylist(), query_matrix, approx_scores, windows
    ):
        window_estimates = estimates[window]
        kth = min(max_rank, len(window_estimates) - 1)
        threshold = np.partition(window_estimates, kth)[kth] + 1e-9 * (
            max_squared_norm + query_vector @ query_vector
        )
        shortlist = (window.start or 0) + np.flatnonzero(
            (window_estimates <= threshold) & (ids[window] != query_id)
        )
        scores = np.sqrt(
            np.cumsum((row_matrix[shortlist] - query_vector) ** 2, axis=1)[:, -1]
        )
        order = np.lexsort((ids[shortlist], scores))
        top_k = order[
            np.sort(np.unique(ids[shortlist][order], return_index=True)[1])[:k]
        ]
        results["query_id"].append(np.full(len(top_k), query_id))
        results["vec_id"].append(ids[shortlist][top_k])
        results["score"].append(scores[top_k])
    return pa.record_batch(
        {name: np.concatenate(chunks) for name, chunks in results.items()}
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
