"""Top-down daily ticket volume forecast: a baseline per weekday, allocated by group share."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.times import date_literal
from cupel.operators.days import fill_missing_days
from cupel.sources.scratch import materialize

MODEL_NAME = "ticket_volume"
INPUTS = ("group_id", "created_at")

# Exponential decay half-lives, in days. The level must track growth closely; group shares change
# slowly, and small groups need more history.
_LEVEL_HALF_LIFE = 28
_SHARE_HALF_LIFE = 112

# Outage spikes do not predict future demand. Daily totals are clipped to this multiple of the
# rolling median for the same weekday, plus a margin for low-volume desks whose median is 0.
_SPIKE_FACTOR = 2
_SPIKE_MARGIN = 5
_WEEKS_EACH_SIDE = 6


def forecast_volume(tickets: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days from ``start`` using earlier tickets, and include the actuals."""
    counts = materialize(
        tickets.dropna(subset=list(INPUTS))
        .groupBy("group_id", F.to_date("created_at").alias("day"))
        .agg(F.count("*").alias("tickets"))
    )
    first_day = date_literal(start)
    history = counts.withColumn("age", F.datediff(first_day, "day")).filter("age > 0")
    totals = _clip_daily_totals(history, start)

    # Both broadcast tables are small: one row per historical day, and one row per weekday.
    share_weight = f"pow(0.5, age / {_SHARE_HALF_LIFE})"
    group_weights = (
        history.join(F.broadcast(totals.select("day", "total", "calm_total")), "day")
        .groupBy("group_id")
        .agg(
            F.expr(
                f"sum(tickets * calm_total / total * {share_weight}) AS group_weight"
            )
        )
    )
    level_weight = f"pow(0.5, age / {_LEVEL_HALF_LIFE})"
    weekday_rates = (
        totals.groupBy(F.weekday("day").alias("weekday"))
        .agg(
            F.expr(f"sum(calm_total * {level_weight}) / sum({level_weight}) AS level"),
            F.expr(f"sum(calm_total * {share_weight}) AS weight"),
        )
        .selectExpr(
            "weekday", "try_divide(level, sum(weight) OVER ()) AS tickets_per_weight"
        )
    )
    horizon = F.explode(F.sequence(first_day, F.date_add(first_day, days - 1)))
    return (
        group_weights.withColumn("day", horizon)
        .withColumn("weekday", F.weekday("day"))
        .join(F.broadcast(weekday_rates), "weekday", "left")
        .join(counts.filter(F.col("day") >= first_day), ["group_id", "day"], "left")
        .selectExpr(
            "group_id",
            "day AS forecast_date",
            "coalesce(group_weight * tickets_per_weight, 0) AS forecast_tickets",
            "coalesce(tickets, 0) AS actual_tickets",
        )
    )


def quality(forecast: DataFrame) -> dict[str, float | None]:
    """Compute the MAE of daily totals and the weighted absolute percentage error of group totals."""
    grouped = forecast.groupingSets(
        [["forecast_date"], ["group_id"]], "forecast_date", "group_id"
    )
    errors = grouped.agg(
        F.expr("abs(sum(forecast_tickets - actual_tickets)) AS error"),
        F.sum("actual_tickets").alias("actual"),
    )
    group_filter = "FILTER (WHERE group_id IS NOT NULL)"
    summary = errors.selectExpr(
        "avg(error) FILTER (WHERE group_id IS NULL) AS daily_mean_absolute_error",
        f"try_divide(sum(error) {group_filter}, sum(actual) {group_filter}) AS group_error_share",
    )
    return summary.first().asDict()


def _clip_daily_totals(history: DataFrame, start: date) -> DataFrame:
    """Return each historical day's ``age``, raw ``total`` and spike-clipped ``calm_total``."""
    daily_totals = history.groupBy("day").agg(F.sum("tickets").alias("total"))
    weekday_window = Window.partitionBy(F.weekday("day")).orderBy("day")
    rolling_window = weekday_window.rowsBetween(-_WEEKS_EACH_SIDE, _WEEKS_EACH_SIDE)
    upper_bound = (
        F.percentile("total", 0.5).over(rolling_window) * _SPIKE_FACTOR + _SPIKE_MARGIN
    )
    return (
        fill_missing_days(daily_totals, "day", start - timedelta(days=1))
        .fillna({"total": 0})
        .withColumn("calm_total", F.least("total", upper_bound))
        .withColumn("age", F.datediff(date_literal(start), "day"))
    )
