"""Ticket history derived from all ingested versions, since silver keeps only the latest."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.desk import terms
from cupel.functions.ratios import percentage
from cupel.functions.times import hours_between, mean_hours, seconds_between
from cupel.operators.days import fill_missing_days, cumulative_daily_sum
from cupel.operators.ranking import latest_per_key
from cupel.operators.shapes import explode_records, record
from cupel.operators.timelines import collapse_value_runs
from cupel.sources.raw import EMISSION_ORDER

RESPONSE_INPUT_COLUMNS = """
    status_label priority_label responder_id created_at updated_at first_response_due_by
""".split()


def build_status_intervals(versions: DataFrame) -> DataFrame:
    """Return one row per continuous interval that a ticket spent in a status."""
    dated = versions.filter("updated_at IS NOT NULL")
    intervals = collapse_value_runs(
        dated, ["ticket_id"], "updated_at", "status_label", EMISSION_ORDER
    )
    is_reopen = F.coalesce(
        terms.is_open() & terms.is_finished("previous"), F.lit(False)
    )
    return intervals.select(
        "ticket_id",
        F.expr("int(run_no) AS span_no"),
        "status_label",
        F.expr("updated_at AS valid_from"),
        F.col("until").alias("valid_to"),
        hours_between(F.col("updated_at"), F.col("until")).alias("hours_in_status"),
        is_reopen.alias("is_reopen"),
    )


def build_group_backlog_snapshots(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return end-of-day open and pending ticket counts per group, omitting days with no backlog.

    Each open state emits +1 for its group when it starts and -1 when the next state starts, which
    avoids exploding tickets into one row per day. Deduplicating to one version per day first also
    bounds the size of each ticket's window partition.
    """
    dated = versions.filter("updated_at IS NOT NULL").withColumn(
        "day", F.to_date("updated_at")
    )
    daily_states = latest_per_key(
        dated, ["ticket_id", "day"], ["updated_at", *EMISSION_ORDER]
    )
    next_day = F.lead("day").over(Window.partitionBy("ticket_id").orderBy("day"))
    deltas = [
        record(snapshot_date="day", change=F.lit(1)),
        record(snapshot_date="next_day", change=F.lit(-1)),
    ]
    metrics = ["open_tickets", "pending_tickets"]
    backlog = (
        daily_states.withColumn("next_day", next_day)
        .filter(terms.is_open())
        .select("group_id", "status_label", explode_records(deltas))
        .filter("snapshot_date IS NOT NULL")
        .groupBy("snapshot_date", "group_id")
        .agg(
            F.sum("change").alias("open_tickets"),
            F.expr("sum(if(status_label = 'Pending', change, 0)) AS pending_tickets"),
        )
        .withColumns(
            {
                name: cumulative_daily_sum(name, "snapshot_date", ["group_id"])
                for name in metrics
            }
        )
    )
    snapshots = fill_missing_days(
        backlog, "snapshot_date", as_of, keys=["group_id"], carry=metrics
    )
    return snapshots.filter("open_tickets > 0")


def estimate_first_response_times(versions: DataFrame) -> DataFrame:
    """Estimate hours to first response by priority, with an ``All`` rollup row.

    The API has no first-response timestamp, so the first ingested update in which the ticket is
    assigned to an agent or Pending serves as a proxy. A sync captures only the latest of a day's
    updates, so the estimate is an upper bound.

    If a ticket is already finished when first observed as handled, only its resolution time is
    known. These tickets are counted and averaged separately.
    """
    is_handled = (
        F.expr("responder_id IS NOT NULL OR status_label = 'Pending'")
        | terms.is_finished()
    )
    is_after_creation = F.expr("updated_at > created_at")
    observation = record(seen_at="updated_at", was_finished=terms.is_finished())
    attributes = F.struct("priority_label", "created_at", "first_response_due_by")
    tickets = versions.groupBy("ticket_id").agg(
        F.max_by(attributes, F.struct(*EMISSION_ORDER)).alias("latest"),
        F.min(F.when(is_handled & is_after_creation, observation)).alias("first"),
    )
    wait_seconds = seconds_between(F.col("created_at"), F.col("seen_at"))
    durations = {
        "responded": F.when((wait_seconds > 0) & ~F.col("was_finished"), wait_seconds),
        "finished": F.when((wait_seconds > 0) & F.col("was_finished"), wait_seconds),
    }
    avg_hours = {name: mean_hours(F.sum(name), F.count(name)) for name in durations}
    deadline = F.when(F.isnotnull("responded"), F.col("first_response_due_by"))
    on_time_pct = percentage(
        F.count_if(F.col("seen_at") <= deadline), F.count(deadline)
    )
    return (
        tickets.select("latest.*", "first.*")
        .filter("created_at IS NOT NULL")
        .withColumns(durations)
        .rollup("priority_label")
        .agg(
            F.count("*").alias("tickets"),
            F.count("responded").alias("responded_tickets"),
            avg_hours["responded"].alias("est_avg_hours_to_first_response"),
            on_time_pct.alias("est_pct_within_deadline"),
            F.count("finished").alias("first_seen_finished_tickets"),
            avg_hours["finished"].alias("avg_hours_until_seen_finished"),
        )
        .fillna({"priority_label": "All"})
    )
