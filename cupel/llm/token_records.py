"""Read and write token ids as length-delimited, checksummed binary records with an offset index.

A folder contains ``records/part-*.records`` and the Parquet table ``index``. Each record file is a
sequence of frames::

    uint64 length | uint32 checksum of the length | payload | uint32 checksum of the payload

Checksums are masked CRC-32C, so the framing matches the TFRecord format. Each payload is one
document: ``uint8 has_id | int64 id | uint8 bytes per token | tokens``. Values are little-endian.

The index has one row per record: ``doc_id``, ``file``, byte ``offset`` and ``size``, ``n_tokens``,
and the global token offset ``start``. It is written last and acts as the commit for the record
files. Each task attempt writes its own file, so executor failures cannot corrupt the output.
"""

import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.batches import slice_by_size, find_run_boundaries, slice_texts_by_size
from cupel.llm.checksums import masked_crc32c
from cupel.llm.encoding import Encoder
from cupel.llm.frames import get_shuffle_partitions, whole_text
from cupel.operators.sizing import input_bytes
from cupel.sources import files
from cupel.sources.scratch import materialize

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_FORMAT = "<?qB"

_INPUT_BYTES_PER_FILE = 256 * 2**20
_CHUNK_BYTES = 4 * 2**20

_WRITE_RESULT_SCHEMA = (
    "doc_id long, file string, offset long, size long, n_tokens long, start long"
)


class CorruptRecordError(ValueError):
    """Raised when a frame is truncated or fails checksum verification."""


def write_token_records(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text and write the records in ascending id order to a folder with no index.

    Each row produces one record, regardless of text length. Null or empty text produces only the
    end token. Null ids sort last; rows with duplicate ids are all kept, ordered by text hash.
    No other columns are read. Empty input produces an empty index and no record files.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token records")
    texts_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text")
    )
    records_uri = files.as_uri(spark, f"{folder}/records")
    sorted_df = _range_partition_by_id(
        texts_df,
        get_shuffle_partitions(spark, input_bytes(docs) / _INPUT_BYTES_PER_FILE),
    )
    written_df = materialize(
        sorted_df.mapInArrow(
            lambda batches: _write_partition(batches, records_uri, encoder),
            _WRITE_RESULT_SCHEMA,
        )
    )

    # One row per task regardless of document count, so a global window and broadcast are safe.
    token_counts = written_df.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    token_offsets = token_counts.selectExpr(
        "file", "sum(tokens) OVER (ORDER BY file) - tokens AS before"
    )
    index_df = written_df.join(F.broadcast(token_offsets), "file").withColumn(
        "start", F.expr("start + before")
    )
    index_df.select(*written_df.columns).write.parquet(f"{folder}/index")


def read_token_records(
    spark: SparkSession,
    folder: str,
    *,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read and verify all records, returning ``doc_id``, ``start`` and ``tokens``.

    ``tokens`` is an array, or binary little-endian uint32 values if ``packed`` is set. With a
    ``shuffle_seed``, rows are returned in a reproducible random order. Only the index is shuffled;
    tasks then seek to their records. Corrupt data raises ``CorruptRecordError``.
    """
    index_df = spark.read.schema(_WRITE_RESULT_SCHEMA).parquet(f"{folder}/index")
    num_partitions = max(index_df.select("file").distinct().count(), 1)
    sort_key = (
        "start" if shuffle_seed is None else F.xxhash64(F.lit(shuffle_seed), "start")
    )
    partitioned_df = index_df.select(
        "file", "offset", "size", "start"
    ).repartitionByRange(num_partitions, sort_key)
    records_uri = files.as_uri(spark, f"{folder}/records")
    return partitioned_df.sortWithinPartitions(sort_key).mapInArrow(
        lambda batches: _read(batches, records_uri, packed),
        f"doc_id long, start long, tokens {'binary' if packed else 'array<int>'}",
    )


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a frame with a length prefix and both checksums."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    frame_fields = zip(
        lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads)
    )
    return [*map(b"".join, frame_fields)]


def decode_frames(data: bytes) -> list[memoryview]:
    """Verify a sequence of frames, such as a whole file, and return their payloads."""
    remaining = memoryview(data)
    fields = []
    checksums = []
    # Lengths and payloads alternate, and each is followed by its checksum.
    while (is_payload := len(fields) % 2) or remaining:
        size = int.from_bytes(fields[-1], "little") if is_payload else _LENGTH_BYTES
        if (end := size + _CHECKSUM_BYTES) > len(remaining):
            raise CorruptRecordError("A record is cut off.")
        fields.append(remaining[:size])
        checksums.append(bytes(remaining[size:end]))
        remaining = remaining[end:]
    if checksums != masked_crc32c(fields):
        raise CorruptRecordError("A record fails its checksum.")
    return fields[1::2]


def parse_payload(payload: memoryview) -> tuple[int | None, np.ndarray]:
    """Parse a record payload into its document id and tokens."""
    has_id, doc_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    tokens = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
    )
    return doc_id if has_id else None, tokens


def _range_partition_by_id(df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition and sort by id. Tie-breakers avoid skew from duplicate ids or rows."""
    sort_keys = [F.asc_nulls_last("doc_id"), "digest"]
    salted_df = df.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned_df = salted_df.repartitionByRange(num_partitions, *sort_keys, "origin")
    return partitioned_df.sortWithinPartitions(*sort_keys, "text").select(*df.columns)


def _write_partition(
    batches: Iterator[pa.RecordBatch], records_uri: str, encoder: Encoder
) -> Iterator:
    """Write a partition's documents to a new file and yield its index rows."""
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in slice_texts_by_size(batch["text"], _CHUNK_BYTES)
    )
    if (chunk := next(chunks, None)) is None:
        return
    filesystem, folder = FileSystem.from_uri(records_uri)
    filesystem.create_dir(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex}.records"
    byte_offset = token_offset = 0
    with filesystem.open_output_stream(f"{folder}/{file_name}") as stream:
        while chunk is not None:
            encoded = encoder.encode(chunk["text"])
            payloads = [
                struct.pack(
                    _HEADER_FORMAT, doc_id is not None, doc_id or 0, encoder.width
                )
                + tokens
                for doc_id, tokens in zip(chunk["doc_id"].to_pylist(), encoded)
            ]
            frames = encode_frames(payloads)
            stream.write(b"".join(frames))
            byte_offsets = np.cumsum([byte_offset, *map(len, frames)])
            token_offsets = np.cumsum(
                [token_offset, *(len(tokens) // encoder.width for tokens in encoded)]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "file": pa.repeat(file_name, len(frames)),
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "n_tokens": np.diff(token_offsets),
                    "start": token_offsets[:-1],
                }
            )
            byte_offset, token_offset, chunk = (
                byte_offsets[-1],
                token_offsets[-1],
                next(chunks, None),
            )


def _read(
    batches: Iterator[pa.RecordBatch], records_uri: str, packed: bool
) -> Iterator:
    """Yield the records referenced by the index rows, preserving their order."""
    filesystem, folder = FileSystem.from_uri(records_uri)
    for batch in batches:
        for chunk_slice in slice_by_size(batch["size"].to_numpy(), _CHUNK_BYTES):
            index_rows = batch[chunk_slice]
            records = [
                *map(
                    parse_payload,
                    decode_frames(_read_frames(filesystem, folder, index_rows)),
                )
            ]
            if len(records) != index_rows.num_rows:
                raise CorruptRecordError("A file lacks records that the index lists.")
            ids, sequences = zip(*records)
            if packed:
                tokens = pa.array(
                    [sequence.astype("<u4").tobytes() for sequence in sequences]
                )
            else:
                tokens = pa.array([sequence.astype(np.int32) for sequence in sequences])
            columns = [pa.array(ids, pa.int64()), index_rows["start"], tokens]
            yield pa.record_batch(columns, ["doc_id", "start", "tokens"])


def _read_frames(
    filesystem: FileSystem, folder: str, index_rows: pa.RecordBatch
) -> bytes:
    """Read the frames for the index rows, opening each file once and coalescing adjacent reads."""
    offsets = index_rows["offset"].to_numpy()
    sizes = index_rows["size"].to_numpy()
    file_ids = pc.dictionary_encode(index_rows["file"]).indices.to_numpy()
    runs_by_file, buffers = defaultdict(list), {}
    for start, end in pairwise(
        find_run_boundaries(file_ids, offsets + sizes - np.cumsum(sizes))
    ):
        runs_by_file[index_rows["file"][start].as_py()].append((start, end))
    for file_name, runs in runs_by_file.items():
        with filesystem.open_input_file(f"{folder}/{file_name}") as stream:
            for start, end in runs:
                buffers[start] = stream.read_at(sizes[start:end].sum(), offsets[start])
    return b"".join(buffers[start] for start in sorted(buffers))
