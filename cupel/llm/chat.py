"""Format conversations as token ids and loss masks for fine-tuning, and audit the output."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.chat_template import ChatTemplate, load_encoding
from cupel.llm.frames import whole_text
from cupel.operators.joins import join_dimension
from cupel.sources.scratch import materialize

_POSITION_FIELDS = {"conv_id": pa.int64(), "section": pa.int64(), "piece": pa.int64()}
_FORMATTED_SCHEMA = pa.schema(
    {
        **_POSITION_FIELDS,
        "is_whole": pa.bool_(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DECODED_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns": pa.string(),
        "loss": pa.string(),
        "chars": pa.int64(),
    }
)
_DIGESTS_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROUND_TRIP_SCHEMA = pa.schema(
    dict(_POSITION_FIELDS, decoded=_DECODED_TYPE, digests=_DIGESTS_TYPE)
)
_AUDIT_SCHEMA = pa.schema({"conv_id": pa.int64(), "digests": _DIGESTS_TYPE})

# Sentinel section for turns with a null turn number, so that they sort last.
_LAST_SECTION = 2**63 - 1
_ROWS_PER_BATCH = 64


class ChatFormatter:
    """Applies the chat template using a vocabulary that is loaded once and broadcast."""

    def __init__(self, spark: SparkSession, ranks_file: str) -> None:
        self._encoding = spark.sparkContext.broadcast(load_encoding(ranks_file))

    def format(
        self,
        turns: DataFrame,
        *,
        train_on_end: bool = True,
        section_turns: int = 256,
        piece_chars: int = 2**17,
    ) -> DataFrame:
        """Build ``input_ids`` and ``loss_mask`` from ``conv_id``, ``turn``, ``role`` and ``text``.

        The mask covers assistant messages and, if ``train_on_end`` is set, their end markers.

        A typical conversation produces a single row with ``is_whole`` set. Larger conversations are
        partitioned across tasks, with one ``section`` per ``section_turns`` turn numbers. Each
        section is split at turn boundaries into ``piece`` rows of about ``piece_chars`` characters.
        Concatenating the rows in (section, piece) order gives the full conversation.

        Null texts and roles are treated as empty, and text is never truncated. Null turn numbers
        sort last, ties are broken by role and then text, and duplicate rows are kept. Rows with a
        null id form one conversation. Other columns are ignored. Empty input produces no rows.
        """
        section = F.expr(
            f"coalesce(bigint(turn) DIV {section_turns}, {_LAST_SECTION}) AS section"
        )
        role, text = (whole_text(name).alias(name) for name in ("role", "text"))
        turns_df = turns.select(
            F.col("conv_id").cast("long"), section, "turn", role, text
        )
        # Wrap the id in a struct to make the join key null-safe.
        turns_df = turns_df.withColumn("key", F.struct("conv_id"))
        bounds_df = turns_df.groupBy("key").agg(
            F.expr("min(section) first"), F.expr("max(section) last")
        )
        nonzero_bounds_df = materialize(bounds_df.where("first != 0 OR last != 0"))
        encoding = self._encoding

        def tokenize_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            template = ChatTemplate(encoding.value)
            sections = groupby(
                _rows(batches), itemgetter("conv_id", "section", "first", "last")
            )
            for (conv_id, section_id, first, last), section_rows in sections:
                pieces = pairwise(
                    chain(_chunk_turns(section_rows, piece_chars), [None])
                )
                for piece_id, (piece, next_piece) in enumerate(pieces):
                    is_first = section_id == first and not piece_id
                    is_last = section_id == last and not next_piece
                    ids_and_mask = template.assemble(piece, is_first, train_on_end)
                    yield conv_id, section_id, piece_id, is_first and is_last, *ids_and_mask

        return (
            join_dimension(turns_df, nonzero_bounds_df, ["key"])
            .drop("key")
            .fillna(0, ["first", "last"])
            .repartition("conv_id", "section")
            .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
            .transform(_map_rows, tokenize_sections, _FORMATTED_SCHEMA)
        )

    def audit(self, formatted_df: DataFrame) -> DataFrame:
        """Decode formatted rows and return the digests of each conversation.

        The digests are ``n_turns``; ``turns_sha256`` of every role and text, each followed by a
        newline; ``loss_chars`` and ``loss_sha256`` of the text selected by the loss mask; and
        ``formatted_chars``. Single-row conversations are hashed before the shuffle. Hashing is
        sequential, so the pieces of a larger conversation are streamed in order through one task.
        """
        encoding = self._encoding

        def decode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            template = ChatTemplate(encoding.value)
            for batch in batches:
                for *values, ids, mask in zip(*batch.columns):
                    *position, is_whole = (value.as_py() for value in values)
                    decoded = _decode(
                        template, np.asarray(ids.values), np.asarray(mask.values)
                    )
                    yield *position, *(
                        (None, _compute_digests([decoded]))
                        if is_whole
                        else (decoded, None)
                    )

        def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for (conv_id, digests), pieces in groupby(
                _rows(batches), itemgetter(*_AUDIT_SCHEMA.names)
            ):
                yield conv_id, digests or _compute_digests(
                    piece["decoded"] for piece in pieces
                )

        return (
            formatted_df.select(*_FORMATTED_SCHEMA.names)
            .transform(_map_rows, decode_pieces, _ROUND_TRIP_SCHEMA)
            .repartition("conv_id")
            .sortWithinPartitions(*_POSITION_FIELDS)
            .transform(_map_rows, finalize_digests, _AUDIT_SCHEMA)
            .select("conv_id", "digests.*")
        )


def _chunk_turns(
    turns: Iterable[dict], piece_chars: int
) -> Iterator[list[tuple[str, str]]]:
    piece, n_chars = [], 0
    for turn in turns:
        piece.append((turn["role"], turn["text"]))
        n_chars += len(turn["role"]) + len(turn["text"]) + 1
        if n_chars >= piece_chars:
            yield piece
            piece, n_chars = [], 0
    if piece:
        yield piece


def _decode(template: ChatTemplate, ids: np.ndarray, mask: np.ndarray) -> dict:
    turns = [f"{role}\n{text}\n" for role, text in template.turns(ids)]
    decoded = (
        len(turns),
        "".join(turns),
        template.content(ids[mask]),
        len(template.render(ids)),
    )
    return dict(zip(_DECODED_TYPE.names, decoded))


def _compute_digests(pieces: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for piece in pieces:
        turns_hash.update(piece["turns"].encode())
        loss_hash.update(piece["loss"].encode())
        n_turns += piece["n_turns"]
        loss_chars += len(piece["loss"])
        formatted_chars += piece["chars"]
    digests = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGESTS_TYPE.names, digests))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _map_rows(
    frame: DataFrame, produce: Callable[..., Iterator], schema: pa.Schema
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields individual rows instead of batches."""

    def produce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = produce(batches)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)

    return frame.mapInArrow(produce_batches, from_arrow_schema(schema))
