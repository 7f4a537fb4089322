"""Gold service desk tables, built from silver tickets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.desk import terms
from cupel.functions.ratios import percentage
from cupel.functions.times import (
    mean_hours,
    rounded_hours,
    seconds_between,
    timestamp_literal,
)
from cupel.identity.xref import DESK, filter_mappings_by_system, staff_column_aliases
from cupel.operators.days import fill_missing_days, cumulative_daily_sum
from cupel.operators.joins import join_dimension, join_dimensions
from cupel.operators.shapes import explode_records, record

# Silver columns required by each gold table.
SUMMARY_INPUT_COLUMNS = """
    subject status_label priority_label source_label ticket_type category sub_category
    requester_id responder_id group_id department_id is_escalated
    created_at updated_at due_by first_response_due_by
""".split()
DAILY_INPUT_COLUMNS = (
    "status_label priority_label is_escalated created_at updated_at".split()
)
BACKLOG_INPUT_COLUMNS = "status_label created_at updated_at".split()
SLA_INPUT_COLUMNS = """
    status_label group_id category created_at updated_at due_by first_response_due_by
""".split()
SUPPORT_INPUT_COLUMNS = """
    subject status_label priority_label category created_at requester_id responder_id group_id
""".split()

SLA_GRAIN = ("period_start", "period_type", "group_id", "category")
TICKET_ROLES = {"requester": "requester_id", "agent": "responder_id"}


def ticket_summary(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Return each ticket with its age, open flag and SLA breach flags.

    The API has no first-response timestamp, so the first-response breach flag only indicates
    that the deadline has passed.
    """
    as_of_ts = timestamp_literal(as_of)
    split_index = SUMMARY_INPUT_COLUMNS.index("created_at") + 1
    return tickets.select(
        "ticket_id",
        *SUMMARY_INPUT_COLUMNS[:split_index],
        F.to_date("created_at").alias("created_date"),
        *SUMMARY_INPUT_COLUMNS[split_index:],
        rounded_hours(seconds_between(F.col("created_at"), as_of_ts)).alias(
            "hours_since_created"
        ),
        terms.is_open().alias("is_open"),
        terms.is_overdue(as_of).alias("is_resolution_sla_breached"),
        terms.is_past_deadline("first_response_due_by", as_of).alias(
            "is_first_response_sla_breached"
        ),
        as_of_ts.alias("_gold_built_at"),
    )


def daily_metrics(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Compute metrics for every day from the first ticket's creation through ``as_of``.

    Each ticket is exploded into a creation event and a last-update event, so one scan covers
    both dates. The backlog counts only currently open tickets, so it never decreases; see
    ``build_backlog_history`` for the historical backlog.
    """
    is_creation = F.col("is_creation")
    status = F.col("status_label")
    events = [
        record(metric_date=F.to_date("created_at"), is_creation=F.lit(True)),
        record(metric_date=F.to_date("updated_at"), is_creation=F.lit(False)),
    ]
    is_high_or_urgent = F.col("priority_label").isin("High", "Urgent")
    is_finished_same_day = terms.is_finished() & (
        F.to_date("updated_at") == F.col("metric_date")
    )
    resolution_seconds = F.when(~is_creation, terms.resolution_seconds())
    active_days = (
        tickets.select("*", explode_records(events))
        .filter("metric_date IS NOT NULL")
        .groupBy("metric_date")
        .agg(
            F.count_if(is_creation).alias("created"),
            F.count_if(is_creation & F.col("is_escalated")).alias("escalated"),
            F.count_if(is_creation & is_high_or_urgent).alias("pressing"),
            F.count_if(is_creation & terms.is_open()).alias("still_open"),
            F.count_if(is_creation & is_finished_same_day).alias("same_day"),
            F.count_if(~is_creation & (status == "Resolved")).alias("resolved"),
            F.count_if(~is_creation & (status == "Closed")).alias("closed"),
            F.sum(resolution_seconds).alias("seconds"),
            F.count(resolution_seconds).alias("timed"),
        )
        .withColumns(
            {
                "backlog": cumulative_daily_sum("still_open", "metric_date"),
                "created_to_date": cumulative_daily_sum("created", "metric_date"),
            }
        )
        .filter("created_to_date > 0")
    )
    return fill_missing_days(
        active_days, "metric_date", as_of, carry=["backlog"]
    ).select(
        "metric_date",
        F.zeroifnull("created").alias("tickets_created"),
        F.zeroifnull("resolved").alias("tickets_resolved"),
        F.zeroifnull("closed").alias("tickets_closed"),
        mean_hours(F.col("seconds"), F.col("timed")).alias("avg_hours_to_resolution"),
        F.col("backlog").alias("open_ticket_backlog"),
        F.zeroifnull("escalated").alias("escalated_tickets_created"),
        F.zeroifnull("pressing").alias("high_urgent_tickets_created"),
        percentage(F.col("same_day"), F.col("created")).alias("pct_resolved_same_day"),
        timestamp_literal(as_of).alias("_gold_built_at"),
    )


def build_backlog_history(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the daily backlog: +1 at creation, -1 at the last update of a non-open ticket."""
    exit_date = F.when(
        ~terms.is_open(), F.to_date(F.greatest("created_at", "updated_at"))
    )
    deltas = [
        record(metric_date=F.to_date("created_at"), change=F.lit(1)),
        record(metric_date=exit_date, change=F.lit(-1)),
    ]
    net_changes = (
        tickets.filter("created_at IS NOT NULL")
        .select(explode_records(deltas))
        .groupBy("metric_date")
        .agg(F.sum("change").alias("change"))
    )
    return fill_missing_days(net_changes, "metric_date", as_of).select(
        "metric_date",
        cumulative_daily_sum("change", "metric_date").alias("open_ticket_backlog"),
        F.zeroifnull("change").alias("net_change"),
    )


def sla_performance(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Compute weekly and monthly SLA compliance of finished tickets: overall, by group or category.

    A null group or category means "all", so tickets missing one are excluded from that breakdown.
    The first-response SLA counts as met as long as its deadline has not passed.
    """
    periods = [
        record(
            period_start=F.trunc(F.to_date("created_at"), unit), period_type=F.lit(name)
        )
        for unit, name in (("week", "weekly"), ("month", "monthly"))
    ]
    period_keys = ["period_start", "period_type"]
    grouping_sets = [
        period_keys,
        [*period_keys, "group_id"],
        [*period_keys, "category"],
    ]
    sla_met_flags = {
        "resolution": terms.met_resolution_sla(),
        "first_response": ~terms.is_past_deadline("first_response_due_by", as_of),
    }
    counts = (
        tickets.filter(terms.is_finished())
        .withColumns(sla_met_flags)
        .select("group_id", "category", *sla_met_flags, explode_records(periods))
        .groupingSets(grouping_sets, *SLA_GRAIN)
        .agg(
            F.count("*").alias("total_tickets"),
            *(F.count_if(sla).alias(sla) for sla in sla_met_flags),
            (F.grouping("group_id") + F.grouping("category") == 2).alias("is_overall"),
        )
        .filter("is_overall OR group_id IS NOT NULL OR category IS NOT NULL")
    )
    total_count = F.col("total_tickets")
    metric_columns = []
    for sla in sla_met_flags:
        met_count = F.col(sla)
        metric_columns += [
            met_count.alias(f"{sla}_sla_met"),
            (total_count - met_count).alias(f"{sla}_sla_breached"),
            percentage(met_count, total_count).alias(f"{sla}_sla_pct"),
        ]
    built_at = timestamp_literal(as_of).alias("_gold_built_at")
    return counts.select(*SLA_GRAIN, total_count, *metric_columns, built_at)


def support_tickets(
    tickets: DataFrame, xref: DataFrame, dim_staff: DataFrame, desk_groups: DataFrame
) -> DataFrame:
    """Enrich each ticket with the names of its group, requester, agent and agent's manager.

    Accounts are joined to the staff dimension first, so tickets need only one join per role.
    """
    aliases_by_key = {
        "requester_id": staff_column_aliases("requester"),
        "responder_id": staff_column_aliases("agent")
        | {"agent_manager_name": "manager_display_name"},
    }
    accounts = filter_mappings_by_system(xref, DESK).select(
        "source_user_id", "staff_id"
    )
    staff_accounts = join_dimension(accounts, dim_staff, ["staff_id"], "inner")
    string_keys = {
        name: F.expr(f"string({name})") for name in ("group_id", *aliases_by_key)
    }
    facts = tickets.select("ticket_id", *SUPPORT_INPUT_COLUMNS).withColumns(string_keys)
    dimensions = [(desk_groups, ["group_id"])]
    for join_key, aliases in aliases_by_key.items():
        select_exprs = (f"{source} AS {alias}" for alias, source in aliases.items())
        role_dimension = staff_accounts.selectExpr(
            f"source_user_id AS {join_key}", *select_exprs
        )
        dimensions.append((role_dimension, [join_key]))
    return join_dimensions(facts, dimensions).drop(*string_keys)
