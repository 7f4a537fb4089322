"""Reporting queries for the service desk dashboards."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.desk import terms
from cupel.functions.ratios import percentage
from cupel.functions.times import date_literal, hours_between, mean_hours
from cupel.operators.ranking import number_rows, top_per_key, top_rows
from cupel.operators.shapes import explode_records, record

OVERALL_FILTER = "group_id IS NULL AND category IS NULL"

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_HLL_LG_CONFIG_K = 14


def kpi_cards(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the headline KPIs in one row. The mean is over tickets, not over daily means."""
    duration = terms.resolution_seconds()
    compliance = percentage(
        F.count_if(terms.met_resolution_sla()), F.count_if(terms.is_finished())
    )
    return tickets.agg(
        F.count_if(terms.is_open()).alias("open_tickets"),
        mean_hours(F.sum(duration), F.count(duration)).alias("avg_hours_to_resolution"),
        compliance.alias("resolution_sla_pct"),
        F.count_if(F.to_date("created_at") == date_literal(as_of)).alias(
            "tickets_created_today"
        ),
    )


def count_open_by_priority(tickets: DataFrame) -> DataFrame:
    """Count open tickets by priority, ranked by descending count."""
    open_tickets = tickets.filter(terms.is_open())
    counts = open_tickets.groupBy("priority_label").agg(
        F.count("*").alias("open_tickets")
    )
    rank_window = Window.orderBy(F.desc("open_tickets"), "priority_label")
    return counts.withColumn("row_no", F.row_number().over(rank_window))


def open_breakdown(tickets: DataFrame) -> DataFrame:
    """Count open tickets by priority and category, and by priority and group.

    Within its own breakdown, a null category or group means unassigned.
    """
    breakdowns = [
        record(breakdown=F.lit("category"), category="category", group_id=F.lit(None)),
        record(breakdown=F.lit("group"), category=F.lit(None), group_id="group_id"),
    ]
    return (
        tickets.filter(terms.is_open())
        .select("priority_label", explode_records(breakdowns))
        .groupBy("breakdown", "priority_label", "category", "group_id")
        .agg(F.count("*").alias("open_tickets"))
    )


def count_by_status_and_priority(tickets: DataFrame) -> DataFrame:
    """Count tickets by status and priority."""
    grouped = tickets.groupBy(
        "status_label", "priority_label", terms.is_open().alias("is_open")
    )
    return grouped.agg(F.count("*").alias("cnt"))


def compute_workload(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Count assigned, open and overdue tickets by agent and by group; null means unassigned."""
    assignees = [
        record(holder_type=F.lit("agent"), holder_id="responder_id"),
        record(holder_type=F.lit("group"), holder_id="group_id"),
    ]
    return (
        tickets.select("status_label", "due_by", explode_records(assignees))
        .groupBy("holder_type", "holder_id")
        .agg(
            F.count("*").alias("assigned_tickets"),
            F.count_if(terms.is_open()).alias("open_tickets"),
            F.count_if(terms.is_overdue(as_of)).alias("overdue_tickets"),
        )
    )


def top_categories(tickets: DataFrame, limit: int = 10) -> DataFrame:
    """Return the categories with the most tickets."""
    by_category = tickets.filter("category IS NOT NULL").groupBy("category")
    counts = by_category.agg(F.count("*").alias("ticket_count"))
    return top_rows(counts, [F.desc("ticket_count"), "category"], limit)


def get_most_overdue(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the open tickets that are furthest past their resolution deadline."""
    overdue = summary.filter("is_resolution_sla_breached").select(
        "ticket_id",
        "subject",
        "status_label",
        "priority_label",
        "created_date",
        "due_by",
        "hours_since_created",
    )
    return top_rows(overdue, ["due_by", "ticket_id"], limit)


def day_before(daily_metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Return the metrics for the last full day before ``as_of``."""
    return daily_metrics.filter(
        F.col("metric_date") == date_literal(as_of - timedelta(days=1))
    )


def volume_trend(daily_metrics: DataFrame, periods: int = 12) -> DataFrame:
    """Return created and resolved ticket counts for the latest days, weeks and months."""
    grains = [
        record(grain=F.lit("day"), period_start="metric_date"),
        record(grain=F.lit("week"), period_start=F.trunc("metric_date", "week")),
        record(grain=F.lit("month"), period_start=F.trunc("metric_date", "month")),
    ]
    volumes = (
        daily_metrics.select(
            "tickets_created", "tickets_resolved", explode_records(grains)
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("tickets_created").alias("created"),
            F.sum("tickets_resolved").alias("resolved"),
        )
    )
    return top_per_key(volumes, ["grain"], [F.desc("period_start")], periods).drop(
        "row_no"
    )


def weekly_key_metrics(daily_metrics: DataFrame, baseline_weeks: int = 8) -> DataFrame:
    """Return weekly volumes with the week-over-week change and rolling z-score of new tickets."""
    metrics = [
        "tickets_created",
        "tickets_resolved",
        "tickets_closed",
        "escalated_tickets_created",
    ]
    weekly = daily_metrics.groupBy(
        F.trunc("metric_date", "week").alias("week_start")
    ).agg(*(F.sum(name).alias(name) for name in metrics))
    week_window = Window.orderBy("week_start")
    baseline = week_window.rowsBetween(-baseline_weeks, -1)
    created = F.col("tickets_created")
    stddev = F.stddev_samp(created).over(baseline)
    zscore = F.try_divide(created - F.avg(created).over(baseline), stddev)
    return weekly.withColumns(
        {
            "created_change": created - F.lag(created).over(week_window),
            "created_zscore": F.when(
                F.count(created).over(baseline) == baseline_weeks, zscore
            ),
        }
    )


def sla_trend(
    sla: DataFrame, as_of: datetime, months: int = 12, weeks: int = 10
) -> DataFrame:
    """Return overall SLA compliance for the latest periods, excluding future-dated periods."""
    overall = sla.filter(OVERALL_FILTER).filter(
        F.col("period_start") <= date_literal(as_of)
    )
    latest = top_per_key(
        overall, ["period_type"], [F.desc("period_start")], max(months, weeks)
    )
    return latest.filter(
        f"row_no <= if(period_type = 'monthly', {months}, {weeks})"
    ).select(
        "period_type",
        "period_start",
        "total_tickets",
        "resolution_sla_pct",
        "first_response_sla_pct",
    )


def sort_sla_report(sla: DataFrame) -> DataFrame:
    """Add row numbers to the SLA report: newest period first, totals before detail rows."""
    sort_order = [
        F.desc_nulls_first("period_start"),
        "period_type",
        "group_id",
        "category",
    ]
    return number_rows(sla.drop("_gold_built_at"), sort_order)


def worst_sla(tickets: DataFrame, limit: int = 5) -> DataFrame:
    """Return the groups and categories with the lowest resolution SLA compliance."""
    slices = [
        record(slice_type=F.lit("group"), slice_value=F.col("group_id").cast("string")),
        record(slice_type=F.lit("category"), slice_value="category"),
    ]
    total_count = F.count("*")
    met_count = F.count_if("is_met")
    compliance = (
        tickets.filter(terms.is_finished())
        .select(terms.met_resolution_sla().alias("is_met"), explode_records(slices))
        .filter("slice_value IS NOT NULL")
        .groupBy("slice_type", "slice_value")
        .agg(
            total_count.alias("total_tickets"),
            met_count.alias("resolution_sla_met"),
            percentage(met_count, total_count).alias("resolution_sla_pct"),
        )
    )
    sort_order = ["resolution_sla_pct", F.desc("total_tickets"), "slice_value"]
    return top_per_key(compliance, ["slice_type"], sort_order, limit)


def estimate_monthly_requesters(tickets: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct requester counts.

    HyperLogLog sketches are mergeable, so the cumulative count needs no second scan of the tickets.
    """
    month_start = F.trunc(F.to_date("created_at"), "month").alias("month_start")
    monthly = (
        tickets.filter("created_at IS NOT NULL")
        .groupBy(month_start)
        .agg(
            F.count("*").alias("ticket_count"),
            F.hll_sketch_agg("requester_id", _HLL_LG_CONFIG_K).alias("requesters"),
        )
    )
    cumulative_sketch = F.hll_union_agg("requesters").over(
        Window.orderBy("month_start")
    )
    return monthly.select(
        "month_start",
        "ticket_count",
        F.hll_sketch_estimate("requesters").alias("approx_requesters"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_requesters_to_date"),
    )


def estimate_resolution_percentiles(
    tickets: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 resolution hours of finished tickets by priority and category.

    The relative rank error is at most ``1 / accuracy``.
    """
    hours = hours_between(F.col("created_at"), F.col("updated_at"))
    return (
        tickets.filter(terms.is_finished() & hours.isNotNull())
        .groupBy("priority_label", "category")
        .agg(
            F.count("*").alias("ticket_count"),
            F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy).alias("hours"),
        )
        .selectExpr(
            "priority_label",
            "category",
            "ticket_count",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )
