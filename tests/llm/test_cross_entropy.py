import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from cupel.llm.bigrams import CountTable, pack_ints, unpack_ints
from cupel.llm.cross_entropy import cross_entropy_difference
from tests.llm.support import random_text, create_text_df
from tests.support import collect_sorted_rows


def reference_cross_entropy(docs, target):
    corpora = [
        [(text or "").encode().lower().split() for _, text in rows]
        for rows in (target, docs)
    ]
    vocabulary = {word for corpus in corpora for words in corpus for word in words}
    bigrams = [
        [[*pairwise(["|", *words, "|"])] for words in corpus] for corpus in corpora
    ]

    def compute_entropies(training_docs, held_out):
        bigram_counts = Counter(bigram for doc in training_docs for bigram in doc)
        unigram_counts = Counter(word for doc in training_docs for _, word in doc)
        total = unigram_counts.total() - held_out + len(vocabulary) + 1

        def surprisal(previous, word):
            p_unigram = (unigram_counts[word] - held_out + 1) / total
            context_count = unigram_counts[previous] - held_out
            p_bigram = (
                (bigram_counts[previous, word] - held_out) / context_count
                if context_count
                else p_unigram
            )
            return -math.log2((p_bigram + p_unigram) / 2)

        return [
            sum(surprisal(*bigram) for bigram in doc) / len(doc) for doc in bigrams[1]
        ]

    rows = zip(
        docs,
        bigrams[1],
        compute_entropies(bigrams[0], 0),
        compute_entropies(bigrams[1], 1),
    )
    return [
        (doc_id, len(doc), in_domain, general, in_domain - general)
        for (doc_id, _), doc, in_domain, general in rows
    ]


@pytest.mark.parametrize("target_rows, target_words", [(40, 50), (40, 5000), (0, 50)])
def test_scores_match_brute_force(spark, settings, target_rows, target_words):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = random.Random(7)
    target = [(1, random_text(rng, 30, target_words)) for _ in range(target_rows)]
    docs = [(None, "w1"), (-3, None), (-2, ""), (-1, "W1\tw2 É"), (-1, "W1\tw2 É")]
    docs += [(doc_id, random_text(rng, rng.randrange(60), 90)) for doc_id in range(100)]
    docs.append((100, random_text(rng, 40_000, 90)))

    scores = cross_entropy_difference(
        create_text_df(spark, docs), create_text_df(spark, target)
    )

    assert collect_sorted_rows(scores) == [
        pytest.approx(row) for row in reference_cross_entropy(docs, target)
    ]


def test_rare_words_in_large_target_score_better_than_unseen_words(spark):
    target = [(None, "a " * 100_000)] * 21 + [(None, "a twice a twice a once a")]
    docs = [(1, "a twice a"), (2, "a once a"), (3, "a junk a")]
    scores = cross_entropy_difference(
        create_text_df(spark, docs), create_text_df(spark, target)
    )
    seen_twice, seen_once, unseen = (
        score for _, score in collect_sorted_rows(scores, "doc_id", "score")
    )
    assert seen_twice < seen_once < unseen


def test_totals_include_shards_with_no_document_words(spark, settings):
    settings({"spark.sql.shuffle.partitions": "16"})
    docs = [(1, ""), (2, "a b")]
    target = [(1, "b c d e")]
    scores = cross_entropy_difference(
        create_text_df(spark, docs), create_text_df(spark, target)
    )
    assert collect_sorted_rows(scores) == [
        pytest.approx(row) for row in reference_cross_entropy(docs, target)
    ]


def test_held_out_docs_matching_target_word_order_score_lowest(spark):
    rng = random.Random(8)

    def make_strided_text(step):
        start = rng.randrange(40)
        return " ".join(f"w{(start + step * i) % 40}" for i in range(30))

    docs = [
        (doc_id, make_strided_text(1 if doc_id < 20 else rng.choice([3, 7])))
        for doc_id in range(100)
    ]
    target = [(None, make_strided_text(1)) for _ in range(30)]
    scores = cross_entropy_difference(
        create_text_df(spark, docs), create_text_df(spark, target)
    )
    assert collect_sorted_rows(scores.filter("score < 0"), "doc_id") == [
        (doc_id,) for doc_id in range(20)
    ]


def test_target_without_size_estimate_does_not_inflate_partition_count(spark):
    target = spark.sparkContext.parallelize([("a b",)], 1).toDF("text string")
    scores = cross_entropy_difference(create_text_df(spark, [(1, "a")]), target)
    assert scores.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_empty_input(spark):
    assert (
        cross_entropy_difference(
            create_text_df(spark, []), create_text_df(spark, [(1, "a a")])
        ).collect()
        == []
    )


@pytest.mark.parametrize("values", [[], [0], [255, 256], [1, 2**16], [2**62, 0, 2**32]])
def test_pack_ints_round_trips(values):
    assert unpack_ints(pack_ints(np.array(values, np.int64))).tolist() == values


def test_count_table_preserves_counts_across_merges():
    table = CountTable()
    keys = np.arange(0, 300_000, 2)
    for model, offset in (0, 0), (1, 0), (1, 1), (1, 0), (0, 2):
        table.add(model, keys + offset, np.ones(len(keys), np.int64))
    assert table.counts_of(np.array([0, 1, 2])).tolist() == [[1, 0, 2], [2, 1, 2]]
