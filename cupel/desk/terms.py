"""Code mappings and business rules shared by all service desk models."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.times import seconds_between, timestamp_literal

# Mappings from ticket API codes to labels.
STATUS_LABELS = {2: "Open", 3: "Pending", 4: "Resolved", 5: "Closed"}
PRIORITY_LABELS = {1: "Low", 2: "Medium", 3: "High", 4: "Urgent"}
SOURCE_LABELS = {
    1: "Email",
    2: "Portal",
    3: "Phone",
    7: "Chat",
    9: "Feedback Widget",
    10: "Yammer",
}


def is_open(status_column: str = "status_label") -> Column:
    """Return whether the status is Open or Pending. Unknown is neither open nor finished."""
    return F.col(status_column).isin("Open", "Pending")


def is_finished(status_column: str = "status_label") -> Column:
    """Return whether the status is Resolved or Closed."""
    return F.col(status_column).isin("Resolved", "Closed")


def is_past_deadline(deadline_column: str, as_of: datetime) -> Column:
    """Return whether the deadline is strictly before ``as_of``; false for a null deadline."""
    return F.coalesce(F.col(deadline_column) < timestamp_literal(as_of), F.lit(False))


def is_overdue(as_of: datetime) -> Column:
    """Return whether the ticket is still open after its resolution deadline."""
    return is_open() & is_past_deadline("due_by", as_of)


def met_resolution_sla() -> Column:
    """Return whether the ticket is finished and was last updated by its deadline, if it has one."""
    return is_finished() & F.expr("coalesce(updated_at <= due_by, due_by IS NULL)")


def resolution_seconds() -> Column:
    """Return the resolution time in seconds for Resolved tickets, and null for all others.

    The API has no resolution timestamp, so the last update serves as a proxy. Closed tickets are
    excluded because their last update records the closure rather than the resolution.
    """
    elapsed_seconds = seconds_between(F.col("created_at"), F.col("updated_at"))
    return F.when(F.col("status_label") == "Resolved", elapsed_seconds)
