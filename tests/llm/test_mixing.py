import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cupel.llm.mixing import mix_sources, repeat_rows
from cupel.llm.recipes import build_standard_mix
from cupel.operators.shapes import create_literal_df
from tests.llm.support import physical_plan, random_text, create_text_df
from tests.support import collect_sorted_rows

DOC_SCHEMA = "doc_id long, text string, source string, worth double"


def weights(spark, source_weights):
    return create_literal_df(
        spark, list(source_weights.items()), "source string, weight double"
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 400, "😀": 290, None: 1200}
    rows = [
        (None, f"{n} b\tc\nd d e", source, 1.0)
        for source in sizes
        for n in range(sizes[source] // 5)
    ]
    mixed = build_standard_mix(
        create_text_df(
            spark, [*rows, (1, None, "B", 1.0), (2, " ", "a", 1.0)], DOC_SCHEMA
        )
    )
    totals = mixed.groupBy("source", "source_size", "target").agg(
        F.expr("sum(copies * size)")
    )
    # A 3,000-word budget is split by weights 5, 2, 1, 5, 2. Sources B, a and the emoji source
    # are capped at 20, 200 and 580 words.
    expected = {"B": 20, "a": 200, "é": 2200 / 3, "😀": 580, None: 4400 / 3}
    for source, size, target, sampled_size in totals.collect():
        assert (size, target) == (sizes.pop(source), pytest.approx(expected[source]))
        assert abs(sampled_size - target) <= 2.5
    assert not sizes and "Python" not in physical_plan(mixed)


def test_sampling_matches_reference_sort_by_exponential_keys(spark):
    rng = random.Random(4)
    qualities = [None, math.nan, -1.0, 0.2, 1.0, 1.0, 5.0, math.inf]
    rows = [
        (
            doc_id,
            random_text(rng, rng.randrange(1, 30)),
            rng.choice("aaaab"),
            rng.choice(qualities),
        )
        for doc_id in range(1500)
    ]
    docs = create_text_df(
        spark,
        [*rows, *rows[:200], (-1, random_text(rng, 20_000), "b", 1.0)],
        DOC_SCHEMA,
    )
    mixed = mix_sources(
        docs, weights(spark, {"a": 3.0, "b": 1.0}), quality=F.col("worth"), seed=7
    )
    result = mixed.withColumn("draw", F.xxhash64(F.lit(7), "doc_id", "text")).collect()

    for source in "ab":
        rows_by_key = defaultdict(list)
        for row in (row for row in result if row.source == source):
            rate = min(row.worth, 1e9) if row.worth and row.worth > 0 else 1e-9
            rows_by_key[
                -math.log(((row.draw % 2**64 >> 12) + 0.5) / 2**52) / rate
            ].append(row)
        epochs, remaining = divmod(row.target, row.source_size)
        assert epochs == (source == "a")
        for _, tied_rows in sorted(rows_by_key.items()):
            size = sum(row.size for row in tied_rows)
            assert {row.copies for row in tied_rows} == {
                epochs + (remaining >= size / 2)
            }
            remaining -= size
    assert len(result) == 1701 and {(row["_plan"], row.key) for row in result} == {
        ("own", "own")
    }


def test_sampling_favours_high_quality_and_excludes_unweighted_sources(spark):
    rows = [(doc_id, "word", "a", [1.0, 4.0][doc_id % 2]) for doc_id in range(4000)]
    docs = create_text_df(
        spark, [*rows, (1, "word", "unlisted", 9.0), (2, "", "blank", 9.0)], DOC_SCHEMA
    )
    mixed = mix_sources(
        docs,
        weights(spark, {"a": 1.0, "blank": 1.0}),
        budget=400,
        quality=F.col("worth"),
    )
    quality_counts = Counter(
        quality for (quality,) in collect_sorted_rows(repeat_rows(mixed), "worth")
    )
    assert quality_counts.total() == 400 and set(quality_counts) == {1.0, 4.0}
    assert 2.7 < quality_counts[4.0] / quality_counts[1.0] < 5.2


def test_empty_input(spark):
    assert (
        repeat_rows(build_standard_mix(create_text_df(spark, [], DOC_SCHEMA))).collect()
        == []
    )
