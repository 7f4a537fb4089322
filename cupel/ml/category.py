"""Naive Bayes classifier that predicts a ticket's category from the words in its text.

The classes are highly imbalanced, so this uses complement naive Bayes (Rennie et al., 2003), which
is not biased towards large classes. The model is a table with one row per observed word and
category pair, and scoring is a join, so it scales to any number of words or categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import join_dimensions
from cupel.operators.ranking import top_per_key
from cupel.operators.sizing import fits_broadcast
from cupel.sources.scratch import materialize

MODEL_NAME = "ticket_category"
INPUTS = ("subject", "description", "category", "created_at")

# Zero-weight sentinel token added to every ticket, so the majority class is always a candidate.
_ALL_TICKETS_TOKEN = ""

_MARKUP_PATTERN = r"<[^<>]*>|&#?\w+;"
_WORD_PATTERN = r"(\p{L}{2,})"


def train(tickets: DataFrame) -> DataFrame:
    """Build the model table from tickets that have a category; it is empty if there are none.

    A category's score is its ``base`` times the ticket's word count, plus the ``weight`` of each
    of those words seen with that category in training.
    """
    labelled = tickets.filter("category IS NOT NULL").withColumn(
        "word", F.explode(_words())
    )
    counts = materialize(labelled.groupBy("word", "category").count())
    is_word = F.col("word") != _ALL_TICKETS_TOKEN
    occurrences = F.sum(F.when(is_word, F.col("count")).otherwise(0))
    by_word = counts.groupBy("word").agg(occurrences.alias("of_word"))
    by_category = counts.groupBy("category").agg(occurrences.alias("of_category"))
    smoothed_total = by_word.agg(F.expr("sum(of_word + 1)")).first()[0] or 0
    majority_class = (
        counts.filter(~is_word).orderBy(F.desc("count"), "category").limit(1)
    )
    pairs = counts.filter(is_word).union(majority_class.withColumn("count", F.lit(0)))
    return join_dimensions(
        pairs, [(by_word, ["word"]), (by_category, ["category"])]
    ).select(
        "word",
        F.col("category").alias("predicted_category"),
        _to_fixed_point(F.expr("ln((of_word + 1) / (of_word - count + 1))")).alias(
            "weight"
        ),
        _to_fixed_point(F.log(smoothed_total - F.col("of_category"))).alias("base"),
    )


def score(model: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each ticket's ``category`` and ``predicted_category`` (null if the model is empty)."""
    keys = ["ticket_id", "category"]
    tokenized = tickets.select(*keys, _words().alias("words"))
    words = tokenized.selectExpr(
        *keys, "size(words) AS n_words", "explode_outer(words) AS word"
    )
    word_weights = words.join(
        F.broadcast(model) if fits_broadcast(model) else model, "word", "left"
    )
    scores = word_weights.groupBy(*keys, "predicted_category").agg(
        F.expr("sum(weight) + max(n_words * base) AS score")
    )
    best = top_per_key(scores, keys, [F.desc("score"), "predicted_category"], 1)
    return best.select(*keys, "predicted_category")


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Compute accuracy over the scored tickets that have a category."""
    accuracy = F.expr("avg(double(predicted_category = category)) AS accuracy")
    return scored.agg(F.count("category").alias("tickets"), accuracy).first().asDict()


def _words() -> Column:
    """Tokenize a ticket into distinct words, so a pasted log cannot dominate the score."""
    text = F.concat_ws(
        " ", "subject", F.regexp_replace("description", _MARKUP_PATTERN, " ")
    )
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN)))
    return F.array_append(words, _ALL_TICKETS_TOKEN)


def _to_fixed_point(weight: Column) -> Column:
    """Convert to fixed point. Integer sums are order-independent, so scores are deterministic."""
    return F.round(weight * 2**32).cast("long")
