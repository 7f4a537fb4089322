"""Named queries for feature engineering, model training and evaluation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel import catalog
from cupel.functions.times import timestamp_literal
from cupel.ml import breach, category, features, forecast
from cupel.ml.registry import publish_model, report_model_metrics
from cupel.plans.inputs import ModelInputs
from cupel.run_times import FORECAST_FROM, TRAIN_BEFORE
from cupel.sources.scratch import materialize
from cupel.sources.tables import Warehouse


def ticket_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of per-ticket timing features, trailing counts and SLA labels."""
    tickets = ModelInputs(spark, data_dir).stored_tickets(
        *features.FEATURE_INPUT_COLUMNS
    )
    table = Warehouse(spark, warehouse_dir)[catalog.TICKET_FEATURES]
    return table.replace(features.ticket_features(tickets))


def predict_sla_breach(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train on tickets created before ``train_before`` and predict breach risk for later ones."""
    tickets = ModelInputs(spark, data_dir).stored_tickets(*breach.INPUT_COLUMNS)
    is_before_cutoff = F.col("created_at") < timestamp_literal(train_before)
    warehouse = Warehouse(spark, warehouse_dir)
    model = publish_model(
        warehouse, breach.MODEL_NAME, breach.train(tickets.filter(is_before_cutoff))
    )
    scored = materialize(breach.score(model, tickets.filter(~is_before_cutoff)))
    report_model_metrics(warehouse, breach.MODEL_NAME, breach.quality(scored))
    return scored


def predict_ticket_category(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train on labelled tickets before ``train_before`` and predict a category for all others."""
    tickets = ModelInputs(spark, data_dir).stored_tickets(*category.INPUTS)
    is_before_cutoff = F.col("created_at") < timestamp_literal(train_before)
    is_training = F.coalesce(is_before_cutoff & F.isnotnull("category"), F.lit(False))
    warehouse = Warehouse(spark, warehouse_dir)
    training = tickets.filter(is_training)
    model = warehouse[catalog.CATEGORY_MODEL].replace(category.train(training))
    scored = materialize(category.score(model, tickets.filter(~is_training)))
    report_model_metrics(warehouse, category.MODEL_NAME, category.quality(scored))
    return scored


def forecast_ticket_volume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = FORECAST_FROM,
) -> DataFrame:
    """Forecast each group's daily ticket volume for four weeks and record the error metrics."""
    tickets = ModelInputs(spark, data_dir).tickets(*forecast.INPUTS)
    volumes = materialize(forecast.forecast_volume(tickets, start))
    report_model_metrics(
        Warehouse(spark, warehouse_dir), forecast.MODEL_NAME, forecast.quality(volumes)
    )
    return volumes
