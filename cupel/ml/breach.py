"""Logistic regression model for the probability that a ticket breaches its resolution SLA."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.ml.features import timing_and_label_columns
from cupel.sources.scratch import materialize

MODEL_NAME = "sla_breach"
INPUT_COLUMNS = (
    "category group_id source_label status_label created_at updated_at due_by".split()
)

# Features available at ticket creation. Status, priority and agent change later and would leak
# the label. Feature hashing needs no vocabulary and handles unseen values.
_CATEGORICAL_FEATURES = {
    "trait_category": "lower(category)",
    "trait_group": "string(group_id)",
    "trait_source": "source_label",
    "trait_weekday": "string(created_weekday)",
    "trait_allowance": "string(ceil(log2(greatest(allowed_hours, 1))))",
}
_NUM_HASH_FEATURES = 2**12

# Regularization strength as a ticket pseudo-count: stabilizes small samples, fades on large ones.
_PRIOR_TICKETS = 5


def train(tickets: DataFrame) -> PipelineModel | None:
    """Fit the model on tickets with a known outcome, or return None if there are none.

    Tickets with the same features and label are aggregated into one weighted row, so the cost of
    a solver iteration does not grow with the ticket count.
    """
    labelled = _with_features(tickets).filter("is_breached IS NOT NULL")
    training = materialize(
        labelled.groupBy(
            *_CATEGORICAL_FEATURES, F.expr("double(is_breached) AS label")
        ).count()
    )
    ticket_count = training.agg(F.sum("count")).first()[0]
    if not ticket_count:
        return None
    hasher = FeatureHasher(
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_TICKETS / ticket_count,
        standardization=False,
        maxIter=25,
    )
    return Pipeline(stages=[hasher, regression]).fit(training)


def score(model: PipelineModel | None, tickets: DataFrame) -> DataFrame:
    """Predict ``breach_probability`` for each ticket with a deadline; 0.5 if there is no model."""
    df = _with_features(tickets.filter("due_by IS NOT NULL"))
    probability = F.lit(0.5)
    if model:
        df = model.transform(df)
        probability = vector_to_array("probability")[1]
    return df.select(
        "ticket_id", probability.alias("breach_probability"), "is_breached"
    )


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics over the scored tickets with a known outcome."""
    labelled = scored.filter("is_breached IS NOT NULL").selectExpr(
        "breach_probability", "double(is_breached) AS label"
    )
    summary = labelled.agg(
        F.count("*").alias("tickets"),
        F.avg("label").alias("breach_share"),
        F.avg("breach_probability").alias("mean_probability"),
    ).first()
    has_both_classes = summary.breach_share not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="breach_probability")
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return summary.asDict() | {"area_under_roc": auc}


def _with_features(tickets: DataFrame) -> DataFrame:
    with_timing = tickets.withColumns(timing_and_label_columns())
    return with_timing.withColumns(
        {name: F.expr(expr) for name, expr in _CATEGORICAL_FEATURES.items()}
    )
