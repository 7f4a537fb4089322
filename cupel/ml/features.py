"""The gold feature table for ticket models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.desk import terms
from cupel.functions.times import hours_between
from cupel.operators.joins import join_dimension
from cupel.operators.timelines import trailing_window_counts

FEATURE_INPUT_COLUMNS = """
    category group_id source_label requester_id status_label created_at updated_at due_by
""".split()

# Trailing ticket count features: name -> (grouping key, window length in hours).
_DEMAND_WINDOWS = {
    "requester_tickets_30d": ("requester_id", 720),
    "group_tickets_24h": ("group_id", 24),
}


def timing_and_label_columns() -> dict[str, Column]:
    """Return the creation time features, SLA hours and breach label (null until finished)."""
    return {
        "created_weekday": F.weekday("created_at") + 1,
        "created_hour": F.hour("created_at"),
        "allowed_hours": hours_between(F.col("created_at"), F.col("due_by")),
        "is_breached": F.when(terms.is_finished(), F.expr("updated_at > due_by")),
    }


def ticket_features(tickets: DataFrame) -> DataFrame:
    """Build timing features, trailing counts and the SLA label for tickets with a ``created_at``.

    ``tickets`` is scanned three times, so it should be materialized.
    """
    features = tickets.filter("created_at IS NOT NULL").withColumns(
        timing_and_label_columns()
    )
    for name, (key, hours) in _DEMAND_WINDOWS.items():
        demand = trailing_window_counts(tickets, key, "created_at", hours, name)
        features = join_dimension(features, demand, [key, "created_at"])
    return features.select(
        "ticket_id",
        "category",
        "group_id",
        "source_label",
        "created_weekday",
        "created_hour",
        "allowed_hours",
        *_DEMAND_WINDOWS,
        "is_breached",
    )
