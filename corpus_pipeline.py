"""Pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input schema. See the operator each stage calls for how
it handles nulls, duplicates and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from cupel.llm import recipes
from cupel.llm.decontamination import drop_contaminated
from cupel.llm.mixing import repeat_rows
from cupel.llm.near_duplicates import drop_near_duplicates
from cupel.llm.sharding import assign_shards
from cupel.llm.tables import read_table
from cupel.llm.toxicity import drop_toxic
from cupel.sources.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.7. Null texts, empty texts and duplicates are kept."""
    return drop_toxic(
        docs,
        recipes.fit_standard_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a similarity threshold of 0.8, keeping the lowest id in each cluster.

    Exact duplicate rows collapse to one. Blank texts and rows without an id are not clustered
    and are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix. Null is treated as a separate source."""
    return repeat_rows(recipes.build_standard_mix(docs)).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``size``, ``shard`` and ``slot`` on all rows, including duplicates and blanks."""
    return assign_shards(docs, recipes.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes to ``<output_dir>/<name>`` (scratch space by default), and the next stage
    reads from there. A stage's temporary files are released as soon as its output is written.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
