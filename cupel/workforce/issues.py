"""Tracker issues with the assignee, reporter and creator resolved to staff IDs."""

from pyspark.sql import DataFrame

from cupel.identity.xref import TRACKER, resolve_staff_ids
from cupel.operators.ranking import latest_per_key
from cupel.sources.raw import EXTRACTION_ORDER

ISSUE_COLUMNS = ("issue_id", "project_key", "status_name")
ISSUE_ROLES = {"assignee": "assignee", "reporter": "reporter", "creator": "creator"}


def current_issues(raw_issues: DataFrame) -> DataFrame:
    """Return the latest version of each issue."""
    return latest_per_key(raw_issues, ["issue_id"], EXTRACTION_ORDER)


def silver_issues(issues_df: DataFrame, xref_df: DataFrame) -> DataFrame:
    """Build the silver table from current issues, referencing people by staff ID only."""
    return resolve_staff_ids(issues_df, xref_df, TRACKER, ISSUE_ROLES).selectExpr(
        *ISSUE_COLUMNS,
        *(f"{role}_staff_id" for role in ISSUE_ROLES),
        "_airbyte_extracted_at AS _source_updated_at",
    )
