"""Standard settings shared by the reports and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.abuse_model import AbuseModel
from cupel.llm.frames import whole_text
from cupel.llm.mixing import mix_sources, prose_ratio
from cupel.llm.toxicity import fit_toxicity
from cupel.operators.ranking import number_rows

SHARDS = 8

# Weights are assigned round-robin to sources sorted by name, nulls last.
SOURCE_WEIGHTS = [5, 2, 1]


def is_held_out() -> Column:
    """Return whether a row is in the evaluation split, about one third of the documents."""
    return F.expr("coalesce(crc32(string(doc_id)) % 3 = 1, false)")


def fit_standard_toxicity_model(docs: DataFrame, labels: DataFrame) -> AbuseModel:
    """Fit the toxicity model on the labels that are not held out."""
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Resample to 150% of the corpus size, with at most two epochs per source, preferring prose.

    Each input row is preserved in the ``row`` struct, alongside the columns from ``mix_sources``.
    """
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.lit(SOURCE_WEIGHTS)[(F.col("row_no") - 1) % len(SOURCE_WEIGHTS)]
    return mix_sources(
        docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"),
        sources.select("source", weight.alias("weight")),
        budget_share=1.5,
        max_epochs=2,
        quality=prose_ratio(whole_text("text")),
    )
