import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cupel.llm.sharding import assign_shards, write_shards
from tests.llm.support import physical_plan, random_text, create_text_df


def shard_and_validate(spark, rows, num_shards, **options):
    """Shard the rows, assert that all are preserved with contiguous slots, and return them."""
    result = assign_shards(create_text_df(spark, rows), num_shards, **options).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in result)
    assert all(row["_key"] == "own" and 0 <= row.shard < num_shards for row in result)
    for shard, count in Counter(row.shard for row in result).items():
        assert [row.slot for row in result if row.shard == shard] == list(range(count))
    return result


def boundary_errors(result, num_shards):
    target_size = sum(row.size for row in result) / num_shards
    start_offsets = (
        sum(row.size for row in result if row.shard < shard)
        for shard in range(num_shards)
    )
    return [
        abs(offset - shard * target_size) for shard, offset in enumerate(start_offsets)
    ]


def test_boundaries_are_within_tolerance_with_skewed_texts(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, random_text(rng, rng.randrange(1, 9)) + "é") for doc_id in range(4000)
    ]
    rows += [(doc_id, "the very same text again") for doc_id in range(4000, 6000)]
    result = shard_and_validate(spark, rows, 8, tolerance=0.002, range_bytes=4000)
    assert (
        max(boundary_errors(result, 8)) <= 0.002 * sum(row.size for row in result) / 8
    )

    rng.shuffle(rows)
    assert shard_and_validate(spark, rows, 8, tolerance=0.002) == result


def test_small_duplicate_groups_stay_in_one_shard(spark):
    rows = [(doc_id, f"text {doc_id % 300:03}") for doc_id in range(1500)]
    result = shard_and_validate(spark, rows, 7, tolerance=0)
    shards_by_text = defaultdict(set)
    for row in result:
        shards_by_text[row.text].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert max(boundary_errors(result, 7)) <= 5 * 9 / 2


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "alone")],
        [(1, "repeated")] * 30,
        [(None, None), (None, None), (1, ""), (1, None), (2, "x" * 10**6), (3, "😀")],
    ],
)
def test_edge_case_inputs(spark, rows):
    shard_and_validate(spark, rows, 8)


def test_shuffles_once_and_writes_contiguous_slot_ranges(spark, tmp_path):
    sharded_df = assign_shards(
        create_text_df(spark, [(doc_id, str(doc_id)) for doc_id in range(900)]),
        2,
        range_bytes=600,
    )
    plan = physical_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) == 3 and slots == list(range(len(slots)))
