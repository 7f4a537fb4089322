"""Executor-side processing of tiles: bounded groups of documents that share an LSH band.

A tile is keyed by its bucket and two blocks. If the blocks are the same, all pairs within the block
are compared; otherwise only cross-block pairs are. Rows with the same label are already connected.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cupel.llm.batches import (
    encode_utf8,
    find_group_boundaries,
    slice_by_size,
    rebatch_by_group,
)
from cupel.llm.minhash import MinHash

TILE_KEYS = ["bucket", "low", "high"]
CANDIDATE_SCHEMA = "bucket long, low int, high int, node long, partners array<long>"
LINK_SCHEMA = "id long, node long, other_id long, other_node long"

_PAIRS_PER_CHUNK = 2**16


def screen_candidates(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Filter pairs by MinHash signature and yield every row that is in a candidate pair.

    ``partners`` lists the nodes of the subsequent rows that each row is paired with.
    """
    for rows in rebatch_by_group(batches, TILE_KEYS):
        signature_bytes = b"".join(rows["signature"].to_pylist())
        signatures = np.frombuffer(signature_bytes, np.uint8).reshape(rows.num_rows, -1)
        nodes, labels, bands = (
            rows[name].to_numpy() for name in ("node", "label", "band")
        )
        candidate_pairs = []
        for left, right in _iter_pair_chunks(rows):
            labels_differ = labels[left] != labels[right]
            candidate_pairs.append(
                minhash.survivors(
                    signatures, bands, left[labels_differ], right[labels_differ]
                )
            )
        left, right = map(np.concatenate, zip(*candidate_pairs))
        candidate_indices = np.union1d(left, right)
        offsets = np.append(np.searchsorted(left, candidate_indices), len(left)).astype(
            np.int32
        )
        partners = pa.ListArray.from_arrays(offsets, nodes[right])
        candidates = (
            rows.select([*TILE_KEYS, "node"])
            .take(candidate_indices)
            .append_column("partners", partners)
        )
        yield from candidates.to_batches()


def verify_candidates(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Compare candidates' full shingle sets and yield only each tile's spanning forest edges."""
    for rows in rebatch_by_group(batches, TILE_KEYS):
        links = [
            link
            for start, end in pairwise(find_group_boundaries(rows, TILE_KEYS))
            for link in _spanning_links(rows[start:end], minhash)
        ]
        columns = np.array(links, np.int64).reshape(-1, 4).T
        yield pa.record_batch(list(columns), ["id", "node", "other_id", "other_node"])


def _iter_pair_chunks(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs to compare. ``rows`` must be sorted by tile and block."""
    row_indices = np.arange(rows.num_rows)
    tile_end, block_end = (
        np.repeat(boundaries[1:], np.diff(boundaries))
        for boundaries in (
            find_group_boundaries(rows, TILE_KEYS),
            find_group_boundaries(rows, [*TILE_KEYS, "block"]),
        )
    )
    first_partner = np.where(
        rows["low"].to_numpy() == rows["high"].to_numpy(), row_indices + 1, block_end
    )
    pair_counts = tile_end - first_partner
    for chunk in slice_by_size(pair_counts, _PAIRS_PER_CHUNK):
        counts = pair_counts[chunk]
        left = np.repeat(row_indices[chunk], counts)
        yield left, np.repeat(
            first_partner[chunk] - np.cumsum(counts) + counts, counts
        ) + np.arange(len(left))


def _spanning_links(tile: pa.Table, minhash: MinHash) -> Iterator[tuple[int, ...]]:
    ids = tile["id"].to_pylist()
    nodes = tile["node"].to_pylist()
    row_by_node = {node: row for row, node in enumerate(nodes)}
    shingle_sets = [minhash.shingles(text) for text in encode_utf8(tile["text"])]
    components = np.arange(len(ids))
    for row, partners in enumerate(tile["partners"].to_pylist()):
        for other in map(row_by_node.__getitem__, partners):
            if components[row] != components[other] and minhash.links(
                shingle_sets[row], shingle_sets[other]
            ):
                components[components == components[other]] = components[row]
                yield ids[row], nodes[row], ids[other], nodes[other]
