"""Model registry that stores trained models and their evaluation metrics in the warehouse."""

import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel

from cupel import catalog
from cupel.operators.shapes import create_literal_df
from cupel.sources.tables import Warehouse
from cupel.sources.versions import REPLACE, VersionedFolder

logger = logging.getLogger(__name__)

# Evaluation metrics by name; the value is None if the metric is undefined for the data.
Metrics = Mapping[str, float | None]


def publish_model(
    warehouse: Warehouse, name: str, model: PipelineModel | None
) -> PipelineModel | None:
    """Save a model and return the reloaded copy, or return None if no model was trained.

    Score with the returned copy: it is what later runs will load, and it has no training summary,
    which references the SparkSession and cannot always be serialized to executors.
    """
    if model is None:
        return None
    with _model_versions(warehouse, name).publishing(REPLACE, "model") as write:
        model.save(write.folder)
    return load_model(warehouse, name)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel | None:
    """Load the latest version of the named model, or return None if there is none."""
    writes = _model_versions(warehouse, name).live_writes()
    return PipelineModel.load(writes[-1].folder) if writes else None


def report_model_metrics(warehouse: Warehouse, name: str, metrics: Metrics) -> None:
    """Log a model's held-out metrics and append them to the model quality table."""
    logger.info("Held-out quality of %s: %s", name, dict(metrics))
    rows = [
        (name, key, None if value is None else float(value))
        for key, value in metrics.items()
    ]
    report = create_literal_df(
        warehouse.spark, rows, "model string, metric string, value double"
    )
    warehouse[catalog.MODEL_QUALITY].append(report.coalesce(1), name)


def _model_versions(warehouse: Warehouse, name: str) -> VersionedFolder:
    return VersionedFolder(warehouse.spark, warehouse.path("models", name))
