"""End-to-end pipeline tests on a corpus with one synthetic test case per stage."""

import random

import corpus_pipeline
from cupel.llm.tables import SCHEMAS
from cupel.sources.scratch import materialize
from tests.llm.support import (
    replace_random_words,
    random_text,
    create_text_df,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(9)
    benchmark_text = random_text(rng, 30)
    clean_texts = [random_text(rng, 100) for _ in range(40)]
    injected_texts = {
        100: f"{random_text(rng, 50)} you stupid worthless moron",
        101: clean_texts[3],
        102: replace_random_words(rng, clean_texts[4], 1),
        103: f"{random_text(rng, 100)} {benchmark_text}",
        104: None,
    }
    docs = [
        (doc_id, text, "en", ["a", "b", None][doc_id % 3], None)
        for doc_id, text in [*enumerate(clean_texts), *injected_texts.items()]
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*docs, docs[0]], benchmark=[(1, benchmark_text)]
    )

    sharded_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    stage_outputs = {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    ids = {
        name: [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for name, df in stage_outputs.items()
    }
    assert ids["toxicity"] == [0, *range(40), 101, 102, 103, 104]
    assert ids["near_duplicates"] == [*range(40), 103, 104]
    assert ids["decontamination"] == [*range(40), 104]
    # Source "a" is capped at 2,800 of the 6,000 words; the other sources split the rest 2:1.
    source_counts_df = (
        stage_outputs["mixing"].filter("text IS NOT NULL").groupBy("source").count()
    )
    assert collect_sorted_rows(source_counts_df) == [(None, 11), ("a", 28), ("b", 21)]
    assert ids["sharding"] == ids["mixing"]
    assert stage_outputs["mixing"].columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
    ]
    assert collect_sorted_rows(sharded_df.filter("slot = 0"), "shard") == [
        (shard,) for shard in range(8)
    ]


def test_every_stage_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    long_text = random_text(random.Random(10), 50_000)
    rows = [
        (None,) * 5,
        (None,) * 5,
        (1, "", "", None, 0),
        *[(2, long_text, None, None, -1)] * 2,
    ]
    docs_df = input_df = create_text_df(spark, rows, SCHEMAS["documents"])
    data_dir = write_corpus(
        tmp_path, labels=[(None, None, None)], benchmark=[(None, None)]
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        assert set(collect_sorted_rows(docs_df, "size", "row", "`a.b`")) == {
            ("own",) * 3
        }
        docs_df = materialize(stage(spark, docs_df, data_dir))
        row_counts.append(docs_df.count())
    # The only source is upsampled 1.5x, and half a document rounds up to a whole one.
    assert row_counts[:3] == [5, 4, 4] and 5 <= row_counts[3] == row_counts[4] <= 8
    assert (
        collect_sorted_rows(docs_df.filter("doc_id = 2"), "text", "size")
        == [(long_text, len(long_text) + 1)] * 2
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
