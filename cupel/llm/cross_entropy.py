"""Score documents by the cross-entropy difference between a target and a background model.

The method is from Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010).
Both are bigram models with the same smoothing and a shared vocabulary, and both count every token.

Unigram and bigram counts grow with the corpus, so they are never collected or broadcast. Instead,
they are range-partitioned by hash into *shards*. Documents are processed in *chunks*. Each chunk
sends its distinct unigrams and bigrams to their shards and receives the global counts in the same
order. Messages are shuffled as packed arrays, and a chunk sends even a hot key only once.
"""

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm import bigrams
from cupel.llm.batches import encode_utf8, slice_texts_by_size
from cupel.llm.bigrams import (
    BACKGROUND,
    TARGET,
    pack_ints,
    pack_deltas,
    unpack_ints,
    unpack_sorted,
)
from cupel.llm.frames import get_shuffle_partitions, whole_text
from cupel.operators.sizing import input_bytes
from cupel.sources.scratch import materialize

_CHUNK_BYTES = 6 * 2**20
_BYTES_PER_TASK = 16 * 2**20
# With more shards, each chunk's requests would be too small to compress well.
_MAX_SHARDS = 4096
# The size Spark reports for a source when it has no estimate.
_UNKNOWN_SIZE_BYTES = 2**63 - 1

# One packed array per n-gram order: unigrams, then bigrams.
_PER_ORDER_TYPE = pa.list_(pa.binary())
_CHUNK_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "model": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.binary(),
        "words": pa.binary(),
        "tokens": pa.binary(),
    }
)
_ROUTING_FIELDS = {"chunk": pa.int64(), "shard": pa.int32()}
_REQUEST_SCHEMA = pa.schema(
    {
        **_ROUTING_FIELDS,
        "model": pa.int32(),
        "keys": _PER_ORDER_TYPE,
        "counts": _PER_ORDER_TYPE,
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {
        **_ROUTING_FIELDS,
        "counts": _PER_ORDER_TYPE,
        "totals": pa.list_(pa.int64()),
        "size": pa.int64(),
    }
)

_SCORE_SCHEMA = "doc_id long, n_tokens long, target_entropy double, background_entropy double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    *,
    bigram_weight: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's bits per token under both models, and their difference as ``score``.

    A lower score means the text is more similar to ``target`` than to the overall corpus. The
    background model is trained on ``docs``. Texts that also appear in the target score lower.

    The vocabulary includes every target and background word, with no frequency cutoff. Words and
    bigrams are identified by 63-bit hashes. ``n_tokens`` is the word count plus one end token.

    Null or empty texts contain only the end token, and long texts are never truncated. Every row is
    counted and scored, including duplicates and rows with a null id, and identical texts get the
    same score. Other columns are ignored. An empty target gives a uniform model, and empty ``docs``
    produces no rows.
    """
    spark = docs.sparkSession
    text_col = whole_text(text).alias("text")
    corpus_df = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_col)
    target = target.select(F.lit(None).cast("long").alias("doc_id"), text_col)
    if input_bytes(target) >= _UNKNOWN_SIZE_BYTES:
        target = materialize(target)
    chunks_df = materialize(_build_chunks(corpus_df, BACKGROUND))

    n_partitions = get_shuffle_partitions(
        spark, sum(map(input_bytes, (chunks_df, target))) / _BYTES_PER_TASK
    )
    n_shards = min(n_partitions, _MAX_SHARDS)
    responses_df = (
        chunks_df.union(_build_chunks(target, TARGET))
        .drop("doc_ids", "lengths")
        .mapInArrow(
            lambda batches: _build_shard_requests(batches, n_shards),
            from_arrow_schema(_REQUEST_SCHEMA),
        )
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_build_shard_responses, from_arrow_schema(_RESPONSE_SCHEMA))
    )
    return (
        chunks_df.unionByName(responses_df, allowMissingColumns=True)
        .repartition(n_partitions, "chunk")
        .sortWithinPartitions("chunk", F.asc_nulls_first("shard"))
        .mapInArrow(
            lambda batches: _score_chunks(batches, bigram_weight), _SCORE_SCHEMA
        )
        .withColumnRenamed("doc_id", doc_id)
    )


def _build_chunks(texts_df: DataFrame, model: int) -> DataFrame:
    """Dictionary-encode a model's texts into one row per chunk: distinct words and token indices."""
    return texts_df.mapInArrow(
        lambda batches: _encode(batches, model), from_arrow_schema(_CHUNK_SCHEMA)
    )


def _encode(batches: Iterator[pa.RecordBatch], model: int) -> Iterator[pa.RecordBatch]:
    chunk_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for chunk_slice in slice_texts_by_size(batch["text"], _CHUNK_BYTES):
            rows, chunk_id = batch[chunk_slice], chunk_id + 1
            hashes = [*map(bigrams.token_hashes, encode_utf8(rows["text"]))]
            vocabulary, token_indices = bigrams.build_vocabulary(np.concatenate(hashes))
            row = {
                "chunk": chunk_id,
                "model": model,
                "doc_ids": rows["doc_id"].to_pylist(),
                "lengths": pack_ints(np.array([*map(len, hashes)])),
                "words": pack_deltas(vocabulary),
                "tokens": pack_ints(token_indices),
            }
            yield pa.RecordBatch.from_pylist([row], _CHUNK_SCHEMA)


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield a request for every (chunk, shard) pair, since a chunk needs totals from all shards."""
    shard_starts = np.arange(n_shards) * (bigrams.MAX_KEY // n_shards)
    for row in _rows(batches):
        chunk_fields = {"chunk": row["chunk"], "model": row["model"]}
        requests = [
            {**chunk_fields, "shard": shard, "keys": [], "counts": []}
            for shard in range(n_shards)
        ]
        for ngram_hashes in _get_ngram_hashes(row):
            keys, counts = np.unique(ngram_hashes, return_counts=True)
            shard_ranges = pairwise([*np.searchsorted(keys, shard_starts), len(keys)])
            for request, (start, end) in zip(requests, shard_ranges):
                request["keys"].append(pack_deltas(keys[start:end]))
                request["counts"].append(pack_ints(counts[start:end]))
        yield pa.RecordBatch.from_pylist(requests, _REQUEST_SCHEMA)


def _build_shard_responses(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each shard's counts incrementally, then yield a response per background chunk."""
    for shard, requests in groupby(_rows(batches), itemgetter("shard")):
        tables = unigram_table, _ = bigrams.CountTable(), bigrams.CountTable()
        # Spill the requested keys to local disk to avoid shuffling them a second time.
        with TemporaryFile() as spill_file:
            chunk_ids = []
            for request in requests:
                for table, keys, counts in zip(
                    tables, request["keys"], request["counts"]
                ):
                    table.add(
                        request["model"], unpack_sorted(keys), unpack_ints(counts)
                    )
                if request["model"] == BACKGROUND:
                    chunk_ids.append(request["chunk"])
                    pickle.dump(request["keys"], spill_file)
            spill_file.seek(0)
            shard_fields = {
                "shard": shard,
                "totals": unigram_table.totals().tolist(),
                "size": unigram_table.size(),
            }
            for chunk_id in chunk_ids:
                requested_keys = map(unpack_sorted, pickle.load(spill_file))
                counts = [
                    pack_ints(table.counts_of(keys))
                    for table, keys in zip(tables, requested_keys)
                ]
                response = {**shard_fields, "chunk": chunk_id, "counts": counts}
                yield pa.RecordBatch.from_pylist([response], _RESPONSE_SCHEMA)


def _score_chunks(
    batches: Iterator[pa.RecordBatch], bigram_weight: float
) -> Iterator[pa.RecordBatch]:
    for _, (row, *responses) in groupby(_rows(batches), itemgetter("chunk")):
        per_token_counts = []
        for order, ngram_hashes in enumerate(_get_ngram_hashes(row)):
            counts = np.hstack(
                [
                    unpack_ints(resp["counts"][order]).reshape(2, -1)
                    for resp in responses
                ]
            )
            per_token_counts.append(
                counts[:, np.unique(ngram_hashes, return_inverse=True)[1]]
            )
        totals = np.sum([resp["totals"] for resp in responses], axis=0)
        losses = bigrams.compute_token_losses(
            *per_token_counts,
            totals,
            sum(resp["size"] for resp in responses),
            bigram_weight,
        )

        lengths = unpack_ints(row["lengths"])
        entropies = (
            np.add.reduceat(losses, np.cumsum(lengths) - lengths, axis=1) / lengths
        )
        scores = {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_tokens": lengths,
            "target_entropy": entropies[TARGET],
            "background_entropy": entropies[BACKGROUND],
            "score": entropies[TARGET] - entropies[BACKGROUND],
        }
        yield pa.record_batch(scores)


def _get_ngram_hashes(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram hashes for every token in a chunk."""
    hashes = unpack_sorted(row["words"])[unpack_ints(row["tokens"])]
    return hashes, bigrams.hash_bigrams(hashes)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()
