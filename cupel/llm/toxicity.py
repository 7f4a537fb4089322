"""Toxicity scoring with a fuzzy-matched lexicon, extended and calibrated on labelled documents."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cupel.llm.abuse_model import (
    PRIOR_COEFFICIENTS,
    WORD_PATTERN,
    AbuseModel,
    AbuseScorer,
    sigmoid,
)
from cupel.llm.batches import encode_utf8, slice_texts_by_size
from cupel.llm.frames import whole_text, with_struct_fields
from cupel.llm.fuzzy_lexicon import SUFFIX_WILDCARD, max_edit_distance
from cupel.llm.minhash import MinHash
from cupel.operators.ranking import top_per_key
from cupel.sources.scratch import materialize

# Common English insults used as the default seed lexicon.
SEED_TERMS = tuple(
    """asshole bastard bitch cretin dickhead dimwit dumbass idiot imbecile jackass loser moron
    pathetic scum scumbag stupid worthless""".split()
)
# Benign words that would otherwise fuzzy-match a seed term through an edit at the first letter.
_SEED_ALLOWLIST = frozenset(
    "apathetic boron closer ditch hitch itch pitch poser witch".split()
)

# Prior decay factor: a match's weight is multiplied by this for each edit.
_WEIGHT_PER_EDIT = 0.7
# Strength of that prior, as a pseudo-count of labelled texts.
_PRIOR_TEXTS = 2

_STEM_LENGTHS = range(4, 9)
_MIN_TOXIC_TEXTS = 3
_MIN_RELIABILITY = 0.3
_VOTES_PER_TEXT, _MIN_VOTES = 3, 2
_CANDIDATES_PER_TERM = 20
_MAX_ALLOWLIST_WORDS = 50_000
_L2_PENALTY = 0.3

_HIT_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "term": pa.string(),
        "edits": pa.int32(),
        "weight": pa.float64(),
    }
)
_WORD_MATCHES_TYPE = pa.list_(
    pa.struct({"word": pa.string(), "edits": pa.int64(), "term": pa.int64()})
)
_SCORE_RESULT_TYPE = pa.struct({"score": pa.float64(), "hits": pa.list_(_HIT_TYPE)})


def score_toxicity(
    docs: DataFrame, model: AbuseModel, *, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score``, ``predicted`` (1 if score >= threshold) and ``hits`` columns.

    Each hit has code point offsets, the matched term, the edit distance and a context-adjusted
    weight. Scores depend only on the text, which is processed in full without a shuffle. Null and
    empty texts score the same as any text without hits. Duplicate rows get identical scores, and
    an empty input returns no rows.
    """

    @F.arrow_udf(from_arrow_type(_SCORE_RESULT_TYPE))
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = AbuseScorer(model)
        for texts in batches:
            results = []
            for chunk in slice_texts_by_size(texts):
                features, hits = scorer.judge(texts[chunk].to_pylist())
                results += zip(scorer.scores(features).tolist(), hits)
            yield pa.array(results, _SCORE_RESULT_TYPE)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    scored = with_struct_fields(
        docs, score_texts.asNondeterministic()(whole_text(text))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: AbuseModel, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts as toxic, preserving the input columns."""
    wrapped = docs.select(F.struct("*").alias("row"))
    scored = score_toxicity(wrapped, model, text=f"row.{text}", **options)
    return scored.where("predicted = 0").select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_labelled_rows: int = 20_000,
    max_terms: int = 5_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> AbuseModel:
    """Fit the lexicon terms, their weights and the logistic model on documents labelled 0 or 1.

    Samples at most ``max_labelled_rows`` by id hash and deduplicates the texts. Null ids and
    labels are ignored; an id with both labels is treated as toxic. If either class is missing,
    returns a model of the ``seed_terms`` with their prior weights.
    """
    typed_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    )
    sampled_labels = (
        typed_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled_rows)
    )
    texts = docs.select(F.col(doc_id).alias("id"), whole_text(text).alias("text"))
    joined = texts.join(F.broadcast(sampled_labels), "id").withColumn(
        "family", _near_duplicate_key()
    )
    sample = materialize(top_per_key(joined, ["family", "label"], ["id", "text"], 1))

    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return build_lexicon_model(seed_terms)
    base_rate = class_counts[1] / sum(class_counts.values())
    terms = dict.fromkeys([*seed_terms, *_mine_terms(sample, base_rate, max_terms)])
    model = _fit_term_weights(sample, build_lexicon_model(list(terms)), base_rate)
    return replace(model, coefficients=_fit_logistic(sample, model))


def build_lexicon_model(terms: Sequence[str] = SEED_TERMS) -> AbuseModel:
    """Build a model with prior weights from lower-case terms and ``stems*``; needs no labels."""
    weights = (
        tuple(_WEIGHT_PER_EDIT**n for n in range(max_edit_distance(term) + 1))
        for term in terms
    )
    return AbuseModel(tuple(terms), tuple(weights), _SEED_ALLOWLIST.difference(terms))


def _near_duplicate_key() -> Column:
    """Return a single MinHash value, shared by exact duplicates and most near-duplicates."""
    minhash = MinHash()

    @F.arrow_udf("binary")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [minhash.shingles(text)[:1].tobytes() for text in encode_utf8(texts)],
            pa.binary(),
        )

    return min_shingle_hash("text")


def _mine_terms(sample: DataFrame, base_rate: float, max_terms: int) -> list[str]:
    """Return the words and stems that best predict multiple toxic texts, strongest first.

    Many words occur only in toxic texts by chance. To filter them out, each toxic text votes only
    for its strongest candidates.
    """

    @F.arrow_udf("array<string>")
    def extract_words(texts: pa.Array) -> pa.Array:
        chunks = (texts[chunk].to_pylist() for chunk in slice_texts_by_size(texts))
        words = (
            [list(set(map(str.lower, WORD_PATTERN.findall(text)))) for text in chunk]
            for chunk in chunks
        )
        return pa.concat_arrays(
            [pa.array(chunk, pa.list_(pa.string())) for chunk in words]
        )

    terms = F.array_distinct(F.flatten(F.transform("words", _entries)))
    tokenized = sample.select("family", "label", extract_words("text").alias("words"))
    counts = _count_labels(
        tokenized.select("label", F.explode_outer(terms).alias("term")), "term"
    )
    candidates = counts.where(F.col("toxic") >= _MIN_TOXIC_TEXTS)
    candidates = candidates.where(_reliability(base_rate) >= _MIN_RELIABILITY)
    rank_order = [
        F.desc("surprise"),
        F.desc(F.length(F.btrim("term", F.lit(SUFFIX_WILDCARD)))),
        "term",
    ]
    # The limit bounds the size of the broadcast below.
    top_candidates = candidates.select(
        "term", _log_likelihood_ratio(base_rate)
    ).orderBy(*rank_order)
    top_candidates = top_candidates.limit(_CANDIDATES_PER_TERM * max_terms)

    toxic_words = tokenized.where("label = 1").select(
        "family", F.explode_outer("words").alias("word")
    )
    word_terms = toxic_words.withColumn("term", F.explode(_entries(F.col("word"))))
    word_terms = word_terms.join(
        F.broadcast(materialize(top_candidates)), "term"
    ).repartition("family")
    best_per_word = top_per_key(word_terms, ["family", "word"], rank_order, 1).drop(
        "word", "row_no"
    )
    votes = top_per_key(
        best_per_word.distinct(), ["family"], rank_order, _VOTES_PER_TEXT
    )
    selected = (
        votes.groupBy("term", "surprise").count().where(F.col("count") >= _MIN_VOTES)
    )
    return [
        row.term for row in selected.orderBy(*rank_order).limit(max_terms).collect()
    ]


def _entries(word: Column) -> Column:
    """Return a word's candidate lexicon entries: the word itself and its wildcard stems."""
    stems = (
        F.when(
            F.length(word) >= size,
            F.concat(F.substring(word, 1, size), F.lit(SUFFIX_WILDCARD)),
        )
        for size in _STEM_LENGTHS
    )
    return F.array_compact(F.array(word, *stems))


def _fit_term_weights(
    sample: DataFrame, model: AbuseModel, base_rate: float
) -> AbuseModel:
    """Allowlist benign matches, then fit a weight per term and edit distance on the rest."""

    @F.arrow_udf(from_arrow_type(_WORD_MATCHES_TYPE))
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = AbuseScorer(model)
        for texts in batches:
            chunks = (
                scorer.uses(texts[chunk].to_pylist())
                for chunk in slice_texts_by_size(texts)
            )
            yield pa.array(
                [list(matches) for chunk in chunks for matches in chunk],
                _WORD_MATCHES_TYPE,
            )

    matched = sample.select(
        "label", F.inline(find_matches.asNondeterministic()("text"))
    )
    word_counts = materialize(_count_labels(matched, "word", "term", "edits"))
    is_benign = (F.col("clean") >= 2) & (_reliability(base_rate) < _MIN_RELIABILITY)
    benign_words = (
        word_counts.where(is_benign)
        .orderBy(F.desc("clean"), "word")
        .limit(_MAX_ALLOWLIST_WORDS)
    )
    totals = (
        word_counts.where(~is_benign)
        .groupBy("term", "edits")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("term", "edits", F.expr("toxic + clean"), _reliability(base_rate))
    )
    weights = [list(term_weights) for term_weights in model.weights]
    for term, edits, n_texts, reliability in totals.collect():
        smoothed = (n_texts * reliability + _PRIOR_TEXTS * weights[term][edits]) / (
            n_texts + _PRIOR_TEXTS
        )
        weights[term][edits] = max(smoothed, 0.0)
    allowlist = model.innocent.union(row.word for row in benign_words.collect())
    return replace(model, weights=tuple(map(tuple, weights)), innocent=allowlist)


def _count_labels(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.expr("sum(label) AS toxic"), F.expr("sum(1 - label) AS clean")
    )


def _reliability(base_rate: float) -> Column:
    """Rescale a word's toxic rate to 0 at the base rate and 1 if it occurs only in toxic texts."""
    return (F.expr("toxic / (toxic + clean)") - base_rate) / (1 - base_rate)


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a word's label counts against the base rate."""
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    clean_llr = F.zeroifnull(clean * F.log((1 - toxic_rate) / (1 - base_rate)))
    return (toxic * F.log(toxic_rate / base_rate) + clean_llr).alias("surprise")


def _fit_logistic(sample: DataFrame, model: AbuseModel) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the prior.

    There are only a few features, so the sample is collected and fitted on the driver.
    """

    @F.arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = AbuseScorer(model)
        for texts in batches:
            chunks = (
                scorer.judge(texts[chunk].to_pylist())[0]
                for chunk in slice_texts_by_size(texts)
            )
            yield pa.array(
                [row for chunk in chunks for row in chunk], pa.list_(pa.float64())
            )

    rows = sorted(sample.select(extract_features("text"), "label").collect())
    features, labels = map(np.array, zip(*rows))
    prior = coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + _L2_PENALTY * (
            coefficients - prior
        )
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(prior)), gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
