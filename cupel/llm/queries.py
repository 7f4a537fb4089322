"""Queries that run each corpus operator on its full table and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm import recipes
from cupel.llm.cross_entropy import cross_entropy_difference
from cupel.llm.decontamination import find_contamination
from cupel.llm.encoding import Encoder
from cupel.llm.frames import bloom_semi_join
from cupel.llm.minhash import MinHash
from cupel.llm.near_duplicates import find_near_duplicate_groups
from cupel.llm.neighbours import nearest_neighbours
from cupel.llm.secret_ledger import BASE_RULES, scan_versions
from cupel.llm.sharding import assign_shards
from cupel.llm.tables import read_table, tokenizer_file
from cupel.llm.token_records import read_token_records, write_token_records
from cupel.llm.toxicity import score_toxicity
from cupel.sources.scratch import create_scratch_folder
from cupel.sources.tables import Table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with benchmark items, as word counts and spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "array_join(transform(spans, it -> concat(it.start, ':', it.end)), ',') AS spans",
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read back each one's token offset and checksum."""
    folder = folder or create_scratch_folder(spark)
    vocabulary_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    encoder = Encoder(spark, vocabulary_path, end_id=2, by_word=True)
    write_token_records(read_table(spark, data_dir, "documents"), folder, encoder)
    return read_token_records(spark, folder, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(tokens) DIV 4 AS n_tokens",
        "crc32(tokens) AS ids_crc32",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at 0.85 similarity and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinHash(threshold=0.85)).drop("digest")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report suspected secret spans per document. Reusing ``ledger_dir`` avoids rescanning."""
    ledger = Table(spark, ledger_dir or create_scratch_folder(spark))
    scanned_df = scan_versions(read_table(spark, data_dir, "documents"), ledger)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def serialize_findings(findings: Column) -> Column:
        formatted = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(formatted, ",")

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_findings(filter_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_findings(F.col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the standard mix and its source's target."""
    mixed_df = recipes.build_standard_mix(read_table(spark, data_dir, "documents"))
    return mixed_df.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(
        docs, recipes.fit_standard_toxicity_model(docs, labels)
    ).select(
        "doc_id",
        recipes.is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("hits").alias("n_hits"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard, slot and text checksum after balancing shards by byte size."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), recipes.SHARDS)
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, using high-quality documents as the target.

    The target set excludes ``held_out`` documents, so their labels give an unbiased evaluation.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    high_quality_labels = labels.filter("quality = 1").filter(~recipes.is_held_out())
    target_docs = bloom_semi_join(
        docs.select("doc_id", "text"), high_quality_labels, "doc_id"
    )
    return cross_entropy_difference(docs, target_docs).withColumn(
        "held_out", recipes.is_held_out()
    )
