"""Named queries for the service desk."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel import catalog
from cupel.desk import dashboards, history, loads, marts
from cupel.identity.xref import DESK
from cupel.plans import two_loads
from cupel.plans.inputs import ModelInputs
from cupel.run_times import AS_OF
from cupel.sources.tables import Warehouse


def silver_tickets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the silver table of typed, deduplicated tickets and quarantine invalid payloads."""
    warehouse = Warehouse(spark, warehouse_dir)
    loads.load_tickets(
        warehouse, ModelInputs(spark, data_dir).raw("raw_tickets"), as_of
    )
    return warehouse[catalog.TICKETS].read().drop("_airbyte_ab_id")


def silver_tickets_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run an initial and an incremental load of silver tickets and return the table."""
    merged = two_loads.build_merged_tickets(Warehouse(spark, warehouse_dir), data_dir)
    return merged.drop("_airbyte_ab_id")


def ticket_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the gold table of tickets with their age, open flag and SLA breach flags."""
    table = Warehouse(spark, warehouse_dir)[catalog.TICKET_SUMMARY]
    tickets = ModelInputs(spark, data_dir).stored_tickets(*marts.SUMMARY_INPUT_COLUMNS)
    return loads.publish_ticket_summary(table, tickets, as_of)


def daily_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the gold table of ticket metrics per calendar day."""
    table = Warehouse(spark, warehouse_dir)[catalog.DAILY_METRICS]
    tickets = ModelInputs(spark, data_dir).tickets(*marts.DAILY_INPUT_COLUMNS)
    return loads.publish_daily_metrics(table, tickets, as_of)


def sla_performance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the gold table of weekly and monthly SLA compliance by group and category."""
    table = Warehouse(spark, warehouse_dir)[catalog.SLA_PERFORMANCE]
    tickets = ModelInputs(spark, data_dir).tickets(*marts.SLA_INPUT_COLUMNS)
    return loads.publish_sla_performance(table, tickets, as_of)


def support_tickets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of tickets enriched with group, requester and agent names."""
    inputs = ModelInputs(spark, data_dir)
    dim_staff, xref = inputs.staff_lookups([DESK], AS_OF)
    tickets = inputs.tickets(*marts.SUPPORT_INPUT_COLUMNS)
    enriched = marts.support_tickets(
        tickets, xref, dim_staff, inputs.raw("desk_groups")
    )
    return Warehouse(spark, warehouse_dir)[catalog.SUPPORT_TICKETS].replace(enriched)


def kpi_cards(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return open tickets, mean resolution time, SLA compliance and tickets created today."""
    columns = ("status_label", "created_at", "updated_at", "due_by")
    return dashboards.kpi_cards(ModelInputs(spark, data_dir).tickets(*columns), as_of)


def open_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open tickets by priority, ranked by descending count."""
    tickets = ModelInputs(spark, data_dir).tickets("status_label", "priority_label")
    return dashboards.count_open_by_priority(tickets)


def open_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open tickets by priority and category, and by priority and group."""
    columns = ("status_label", "priority_label", "category", "group_id")
    return dashboards.open_breakdown(ModelInputs(spark, data_dir).tickets(*columns))


def status_priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current tickets by status and priority."""
    tickets = ModelInputs(spark, data_dir).tickets("status_label", "priority_label")
    return dashboards.count_by_status_and_priority(tickets)


def agent_group_workload(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count assigned, open and overdue tickets by agent and by group."""
    columns = ("responder_id", "group_id", "status_label", "due_by")
    return dashboards.compute_workload(
        ModelInputs(spark, data_dir).tickets(*columns), as_of
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by ticket count."""
    return dashboards.top_categories(ModelInputs(spark, data_dir).tickets("category"))


def most_overdue_tickets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten open tickets that are furthest past their resolution deadline."""
    tickets = ModelInputs(spark, data_dir).tickets(*marts.SUMMARY_INPUT_COLUMNS)
    return dashboards.get_most_overdue(marts.ticket_summary(tickets, as_of))


def volume_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return created and resolved ticket counts for the latest twelve days, weeks and months."""
    return dashboards.volume_trend(ModelInputs(spark, data_dir).daily_metrics(as_of))


def weekly_key_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return weekly volumes with the week-over-week change and rolling z-score of new tickets."""
    return dashboards.weekly_key_metrics(
        ModelInputs(spark, data_dir).daily_metrics(as_of)
    )


def yesterday_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the metrics for the last full day, used for the morning spot check."""
    return dashboards.day_before(
        ModelInputs(spark, data_dir).daily_metrics(as_of), as_of
    )


def backlog_historical(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the historical daily backlog, including tickets that were finished later."""
    return marts.build_backlog_history(
        ModelInputs(spark, data_dir).tickets(*marts.BACKLOG_INPUT_COLUMNS), as_of
    )


def sla_trend(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return overall SLA compliance for the latest twelve months and ten weeks."""
    return dashboards.sla_trend(
        ModelInputs(spark, data_dir).sla_performance(as_of), as_of
    )


def sla_report_sorted(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the full SLA report with row numbers in display order."""
    return dashboards.sort_sla_report(
        ModelInputs(spark, data_dir).sla_performance(as_of)
    )


def worst_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five groups and five categories with the lowest resolution SLA compliance."""
    columns = ("status_label", "group_id", "category", "updated_at", "due_by")
    return dashboards.worst_sla(ModelInputs(spark, data_dir).tickets(*columns))


def approx_monthly_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct requester counts."""
    tickets = ModelInputs(spark, data_dir).tickets("requester_id", "created_at")
    return dashboards.estimate_monthly_requesters(tickets)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resolution time percentiles by priority and category, as the mean hides the tail."""
    columns = ("status_label", "priority_label", "category", "created_at", "updated_at")
    return dashboards.estimate_resolution_percentiles(
        ModelInputs(spark, data_dir).tickets(*columns)
    )


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's status intervals with their durations and reopen flags."""
    versions = ModelInputs(spark, data_dir).ticket_versions(
        "status_label", "updated_at"
    )
    return history.build_status_intervals(versions)


def backlog_snapshots_by_group(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each group's end-of-day backlog, based on point-in-time ticket state."""
    versions = ModelInputs(spark, data_dir).ticket_versions(
        "status_label", "group_id", "updated_at"
    )
    return history.build_group_backlog_snapshots(versions, as_of)


def time_to_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an upper bound on the mean time to first response."""
    versions = ModelInputs(spark, data_dir).ticket_versions(
        *history.RESPONSE_INPUT_COLUMNS
    )
    return history.estimate_first_response_times(versions)
