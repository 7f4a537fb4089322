"""Detect benchmark passages in documents using an Aho-Corasick automaton.

Items and documents are normalized the same way: A-Z are lowercased, and every non-alphanumeric
ASCII character is a word separator. A *window* is a word n-gram from an item, or the entire item if
it is shorter. A document word is a *hit* if it falls within an occurrence of a window.

Indexing overlapping windows would make the automaton ten times the size of the benchmark. Instead,
each item is indexed once, as non-overlapping blocks of half a window. Every window contains such a
block, so checking the words around each block match determines exactly which windows occur.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cupel.llm.batches import encode_utf8, slice_texts_by_size
from cupel.llm.frames import make_temp_column_names, whole_text, with_struct_fields
from cupel.sources.scratch import materialize

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_fields: Sequence[str] = ("text",),
    window: int = 13,
    min_share: float = 0.05,
    automaton_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Scan each document once, without a shuffle, and add or overwrite these columns:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``item_ids``: ids of the items with a matching window, as sorted distinct strings;
    - ``spans``: runs of matched words, as code point offsets in the original text and word indices;
    - ``contaminated``: whether there are hits and they make up at least ``min_share`` of the words.

    Windows are built separately for each of the ``item_fields``, such as a question and its answer.
    Null or empty texts and fields have no words. Items with a null id produce hits but are omitted
    from ``item_ids``. Each row is evaluated independently, including duplicates and regardless of
    length. An empty benchmark matches nothing.

    The automaton is broadcast and uses about fifty times the size of its items in memory. A
    benchmark larger than ``automaton_bytes`` is hash-partitioned across several automata, with one
    pass for each. This does not change the result.
    """
    field_col = F.explode(F.array(*map(whole_text, item_fields))).alias("field")
    items_df = benchmark.select(
        F.col(item_id).cast("string").alias("id"), field_col
    ).where("field != ''")
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat_ws(" ", "id", "field")))).first()[0]
        or 1
    )
    n_passes = math.ceil(total_bytes / automaton_bytes)

    [result_col] = make_temp_column_names(docs, "found")
    docs = docs.withColumn(
        result_col, F.lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE))
    )
    for pass_index in range(n_passes):
        pass_items_df = items_df.where(
            F.pmod(F.xxhash64("id", "field"), F.lit(n_passes)) == pass_index
        ).distinct()
        matcher = docs.sparkSession.sparkContext.broadcast(
            _build(pass_items_df.collect(), window)
        )
        docs = materialize(docs) if pass_index else docs
        docs = docs.withColumn(
            result_col, _scan_for_matches(matcher, whole_text(text), F.col(result_col))
        )

    threshold = Fraction(str(min_share))
    n_hit = F.col("n_hit")
    meets_threshold = (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    scanned_df = with_struct_fields(docs, F.col(result_col)).drop(result_col)
    return scanned_df.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the input columns unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("row"))
    flagged_df = find_contamination(
        wrapped_df, benchmark, text=f"row.{text}", **options
    )
    return flagged_df.where("NOT contaminated").select("row.*")


def _build(items: Iterable[tuple[str | None, str]], window: int) -> tuple:
    """Return an automaton over all blocks, plus each block's length and its contexts in the items."""
    block_contexts = defaultdict(lambda: defaultdict(set))
    for item_id, field in items:
        words = tuple(field.encode().translate(_NORMALIZATION_TABLE).split())
        if not words:
            continue
        block_len = (window + 1) // 2 if len(words) > window else len(words)
        context_len = min(window, len(words)) - block_len
        for start in range(0, len(words) - block_len + 1, block_len):
            end = start + block_len
            before = words[max(0, start - context_len) : start]
            after = words[end : end + context_len]
            block_contexts[words[start:end]][before[::-1], after, context_len].add(
                item_id
            )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for block_id, block in enumerate(block_contexts):
        automaton.add_word(_join_padded(block).decode("latin-1"), block_id)
    automaton.make_automaton()
    return automaton, [
        (len(block), list(contexts.items()))
        for block, contexts in block_contexts.items()
    ]


def _scan_for_matches(
    matcher: Broadcast, text: Column, previous_result: Column
) -> Column:
    """Return a column of each text's matches, merged with the results of previous passes."""

    @F.arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        results = [
            _scan(*matcher.value, text_bytes, previous)
            for row_slice in slice_texts_by_size(texts)
            for text_bytes, previous in zip(
                encode_utf8(texts[row_slice]), previous_results[row_slice].to_pylist()
            )
        ]
        return pa.array(results, _MATCH_RESULT_TYPE)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    return scan.asNondeterministic()(text, previous_result)


def _scan(
    automaton: ahocorasick.Automaton, blocks: list, text: bytes, previous: dict | None
) -> dict:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    ranges = (
        {(span["first_word"], span["end_word"]) for span in previous["spans"]}
        if previous
        else set()
    )
    item_ids = set(previous["item_ids"] if previous else ())
    for start, end, matched_ids in _find_matching_ranges(automaton, blocks, words):
        ranges.add((start, end))
        item_ids |= matched_ids
    spans = _merge_ranges_to_spans(normalized, ranges) if ranges else []
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for _, _, start, end in spans),
        "item_ids": sorted(item_ids - {None}),
        "spans": spans,
    }


def _find_matching_ranges(
    automaton: ahocorasick.Automaton, blocks: list, words: list
) -> Iterator[tuple]:
    """Yield (start, end, item ids) for each word range covered by matching windows."""
    padded_text = _join_padded(words)
    matches = list(automaton.iter(padded_text.decode("latin-1"))) if blocks else []
    if not matches:
        return
    space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
    ends = np.searchsorted(space_offsets, [offset for offset, _ in matches]).tolist()
    for end, (_, block_id) in zip(ends, matches):
        block_len, contexts = blocks[block_id]
        start = end - block_len
        for (before, after, context_len), item_ids in contexts:
            left = _common_prefix_length(
                before, words[max(0, start - context_len) : start][::-1]
            )
            right = _common_prefix_length(after, words[end : end + context_len])
            if left + right >= context_len:
                yield start - left, end + right, item_ids


def _merge_ranges_to_spans(
    normalized: bytes, ranges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Merge word ranges and add their code point offsets, which normalization preserves."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    offsets = [word.span() for word in re.finditer("[^ ]+", normalized.decode())]
    return [
        (offsets[start][0], offsets[end - 1][1], start, end) for start, end in merged
    ]


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    """Return the number of leading words the two sequences have in common."""
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _join_padded(words: Sequence[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that only whole words match."""
    return b" " + b" ".join(words) + b" "
