import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.batches import rebatch_by_group
from cupel.llm.minhash import MinHash
from cupel.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import replace_random_words, random_text, create_text_df
from tests.support import collect_sorted_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_near_duplicates(docs, threshold):
    min_jaccard = Fraction(str(threshold))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= min_jaccard * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in docs
    )


def generate_corpus():
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        "two words",
        "TWO\twords",
        "two Wörds",
        "two WÖrds",
        "a a a a a a a",
    ]
    for _ in range(12):
        original = random_text(rng, 150)
        texts += [
            original,
            *(
                replace_random_words(rng, original, num_edits)
                for num_edits in (0, 1, 2, 3, 3, 5)
            ),
        ]
    chain = [random_text(rng, 120)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 1))
    frequent_text = random_text(rng, 140)
    footer = random_text(rng, 100)
    long_text = random_text(rng, 30_000)
    texts += [
        *chain,
        long_text,
        replace_random_words(rng, long_text, 50),
        *[frequent_text] * 40,
    ]
    texts += [
        replace_random_words(rng, frequent_text, rng.choice([1, 2, 3]))
        for _ in range(50)
    ]
    texts += [f"{random_text(rng, rng.randrange(6, 16))} {footer}" for _ in range(50)]
    # Pairs that land in the shared footer's skewed LSH buckets but match only each other.
    for prefix in (random_text(rng, 14) for _ in range(15)):
        texts += [f"{prefix} {footer}", f"{prefix} {footer} more"]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), (0, texts[5])]


@pytest.mark.parametrize("threshold, block_size", [(0.8, 512), (0.85, 12)])
def test_groups_match_brute_force(spark, threshold, block_size):
    docs = generate_corpus()
    groups_df = find_near_duplicate_groups(
        create_text_df(spark, docs), MinHash(threshold), block_size=block_size
    )
    assert collect_sorted_rows(groups_df.drop("digest")) == reference_near_duplicates(
        docs, threshold
    )


def test_deduplication_keeps_one_row_per_group_and_all_blank_or_null_id_rows(spark):
    text = random_text(random.Random(1), 200)
    rows = [
        (4, text),
        (4, text),
        (9, text + " end"),
        (9, "its own"),
        (1, None),
        (2, ""),
        (3, ""),
    ]
    docs_df = create_text_df(spark, [*rows, (None, text), (None, text)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (None, text),
        (None, text),
        (1, None),
        (2, ""),
        (3, ""),
        (4, text),
        (9, "its own"),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_empty_input(spark):
    assert drop_near_duplicates(create_text_df(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive():
    minhash = MinHash(0.85)
    hashes = np.arange(100, dtype=np.uint64)
    assert minhash.links(hashes, hashes[:85]) and not minhash.links(hashes, hashes[:84])


@pytest.mark.parametrize("threshold, miss", [(0.8, 1e-5), (0.85, 1e-5), (0.9, 1e-2)])
def test_false_negative_rate_at_threshold_is_within_miss_probability(threshold, miss):
    minhash = MinHash(threshold, miss_probability=miss)
    p_match = threshold + (1 - threshold) / 256
    size = minhash.bands * minhash.band_bytes // len(minhash.least_matches)
    batch_pmf = [
        math.comb(size, n) * p_match**n * (1 - p_match) ** (size - n)
        for n in range(size + 1)
    ]
    unpruned_pmf, p_pruned = np.ones(1), 0.0
    for min_matches in minhash.least_matches:
        unpruned_pmf = np.convolve(unpruned_pmf, batch_pmf)
        p_pruned += unpruned_pmf[:min_matches].sum()
        unpruned_pmf[:min_matches] = 0
    assert p_pruned + (1 - p_match**minhash.band_bytes) ** minhash.bands <= miss


def test_signatures_estimate_similarity_and_dissimilar_pairs_are_pruned():
    minhash = MinHash(0.85)
    hashes = np.random.default_rng(1).integers(2**64, size=(200, 400), dtype=np.uint64)
    signatures = minhash.signatures(
        [row[:size] for size in (400, 340, 200) for row in hashes]
    )
    assert (signatures[:200] == signatures[200:400]).mean() == pytest.approx(
        0.85, abs=0.01
    )
    left_indices = np.arange(200)
    bands = np.zeros(600, int)
    candidate_counts = [
        len(
            minhash.survivors(signatures, bands, left_indices, left_indices + offset)[0]
        )
        for offset in (200, 400)
    ]
    assert candidate_counts == [200, 0]
    assert (
        len(minhash.survivors(signatures, bands + 1, left_indices, left_indices)[0])
        == 0
    )


def test_groups_are_not_split_at_batch_boundaries():
    batches = pa.table({"key": [1, 1, 1, 1, 1, 2, 3, 3, 3]}).to_batches(2)
    rebatched = [
        table["key"].to_pylist() for table in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [[1, 1, 1, 1, 1], [2], [3, 3, 3]]
