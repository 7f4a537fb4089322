"""Test the corpus queries on the sample tables against independent reference implementations."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from cupel.definitions import get_definition_sql
from cupel.llm import queries
from cupel.llm.tables import SCHEMAS
from cupel.sources.raw import raw_path
from tests.llm import test_cross_entropy, test_neighbours
from tests.llm.test_token_records import WORDS, reference_token_ids
from tests.support import assert_same_rows, collect_by_key, collect_sorted_rows


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(raw_path(sample_dir, name)).create_view(name)
        yield connection


@pytest.fixture(scope="module")
def docs(database):
    return database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


@pytest.mark.parametrize("name", ["benchmark_contamination", "near_duplicates"])
def test_query_matches_reference_sql(spark, sample_dir, database, name):
    expected = database.sql(get_definition_sql(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_dir)
    assert_same_rows(actual.select(*expected.column_names), expected)


def test_token_records(spark, sample_dir, docs):
    expected, offset = [], 0
    for doc_id, token_ids in reference_token_ids(WORDS, docs, end_id=2):
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert collect_sorted_rows(queries.token_records(spark, sample_dir)) == expected


def test_source_mix(spark, sample_dir, database):
    mixed_pdf = queries.source_mix(spark, sample_dir).toPandas()
    mixed_pdf = mixed_pdf.merge(
        database.sql("SELECT doc_id, source FROM documents").df()
    )
    by_source = mixed_pdf.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(
        1.5 * mixed_pdf["size"].sum()
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert set(mixed_pdf.copies) == {0, 1, 2}


def test_balanced_shards(spark, sample_dir, docs):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in docs}
    assert collect_by_key(sharded_df, "doc_id", "text_crc32") == checksums
    shard_sizes = collect_by_key(
        sharded_df.groupBy("shard").sum("size"), "shard", "sum(size)"
    )
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.1 * min(shard_sizes.values())


def test_toxicity_recall_and_precision_on_held_out_labels(spark, large_dir):
    labels_df = spark.read.parquet(raw_path(large_dir, "labels"))
    scored_df = (
        queries.toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(scored_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.98 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_embedding_neighbours(spark, sample_dir, database):
    embedding_rows = database.sql(
        "SELECT embedding FROM embeddings ORDER BY vec_id"
    ).fetchall()
    points = np.array([vector for (vector,) in embedding_rows], np.float32)
    ground_truth = test_neighbours.brute_force_knn(
        points, range(0, len(points), 100), 10
    )
    actual = collect_sorted_rows(queries.embedding_neighbours(spark, sample_dir))
    assert (
        len(actual) == len(ground_truth)
        and test_neighbours.recall(actual, ground_truth) >= 0.95
    )


def test_quality_likeness(spark, sample_dir, database, docs):
    high_quality_docs = database.sql(
        "SELECT doc_id, text FROM documents JOIN labels USING (doc_id) WHERE quality"
    )
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    target_docs = [
        row for row in high_quality_docs.fetchall() if row[0] not in held_out_ids
    ]
    expected = test_cross_entropy.reference_cross_entropy(docs, target_docs)
    actual = collect_sorted_rows(queries.quality_likeness(spark, sample_dir))
    assert actual == [pytest.approx((*row, row[0] in held_out_ids)) for row in expected]


def test_quality_likeness_ranks_held_out_high_quality_documents_first(spark, large_dir):
    labels_df = spark.read.parquet(raw_path(large_dir, "labels"))
    scored_df = (
        queries.quality_likeness(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    low_quality, high_quality = (
        scores.to_numpy() for _, scores in scored_df.toPandas().groupby("quality").score
    )
    assert np.less.outer(high_quality, low_quality).mean() >= 0.85
