"""Detect joiners, movers and leavers by comparing consecutive full directory snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.identity.staff import directory_accounts, with_cleaned_manager_id
from cupel.operators.shapes import explode_records, record

_TRACKED_COLUMNS = (
    "email",
    "display_name",
    "job_title",
    "department",
    "is_active",
    "manager_id",
)


def detect_snapshot_changes(users: DataFrame) -> DataFrame:
    """Return one row per snapshot, person and ``change``: joined, left or a changed column's name.

    A snapshot consists of the rows extracted on one day. Deleted accounts appear as leavers here,
    although the golden record retains them. Each person has at most one row per snapshot, which
    bounds the window partition size.
    """
    snapshots = users.withColumn("listing_date", F.to_date("_airbyte_extracted_at"))
    # There is at most one row per day, so the unpartitioned window stays small.
    snapshot_dates = snapshots.select("listing_date").distinct()
    snapshot_dates = snapshot_dates.selectExpr(
        "listing_date",
        "lag(listing_date) OVER (ORDER BY listing_date) AS day_before",
        "lead(listing_date) OVER (ORDER BY listing_date) AS day_after",
    )
    accounts = directory_accounts(snapshots, ["listing_date"])
    people = with_cleaned_manager_id(accounts.filter("exclusion IS NULL"))
    state = F.struct(
        "listing_date",
        *(F.expr(f"string({name}) AS {name}") for name in _TRACKED_COLUMNS),
    )
    person_window = Window.partitionBy("ms_graph_id").orderBy("listing_date")
    in_previous_snapshot = F.expr("before.listing_date <=> day_before")

    def build_change(
        name: str,
        condition: Column,
        old_expr: str,
        new_expr: str,
        date_column: str = "listing_date",
    ) -> Column:
        values = {"old_value": F.expr(old_expr), "new_value": F.expr(new_expr)}
        return F.when(
            condition, record(listing_date=date_column, change=F.lit(name), **values)
        )

    changes = [
        build_change("joined", ~in_previous_snapshot, "string(NULL)", "email"),
        build_change(
            "left",
            F.expr("NOT next_seen <=> day_after"),
            "email",
            "string(NULL)",
            "day_after",
        ),
    ]
    for name in _TRACKED_COLUMNS:
        has_changed = F.expr(f"before IS NOT NULL AND NOT before.{name} <=> now.{name}")
        changes.append(
            build_change(
                name,
                in_previous_snapshot & has_changed,
                f"before.{name}",
                f"now.{name}",
            )
        )
    return (
        people.select("ms_graph_id", "listing_date", "email", state.alias("now"))
        .withColumn("before", F.lag("now").over(person_window))
        .withColumn("next_seen", F.lead("listing_date").over(person_window))
        .join(F.broadcast(snapshot_dates), "listing_date")
        .select("ms_graph_id", explode_records(changes))
        .filter("change IS NOT NULL")
        .select("listing_date", "ms_graph_id", "change", "old_value", "new_value")
    )
