"""Load jobs for the silver and gold ticket tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel import catalog
from cupel.desk import marts
from cupel.desk.tickets import (
    split_latest_and_skipped,
    get_latest_tickets,
    with_loaded_at,
    updated_since,
)
from cupel.functions.times import date_literal
from cupel.operators.merge import high_water_mark
from cupel.operators.shapes import count_rows
from cupel.quality.rules import InRange, QualityError, Unique, enforce
from cupel.sources.raw import EMISSION_ORDER
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table, Warehouse
from cupel.threads import run_concurrently

_SLA_RULES = [
    Unique("grain", together=marts.SLA_GRAIN),
    InRange("resolution_sla_pct", 0, 100),
    InRange("first_response_sla_pct", 0, 100),
]


def load_tickets(
    warehouse: Warehouse,
    raw_tickets: DataFrame,
    run_time: datetime,
    label: str = "rows",
) -> None:
    """Upsert each ticket's last emitted version into silver and quarantine invalid rows."""
    latest, skipped = split_latest_and_skipped(raw_tickets)
    tickets = with_loaded_at(latest, run_time)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.TICKETS].merge_newer(tickets, EMISSION_ORDER, label),
        lambda: warehouse[catalog.SKIPPED_TICKETS].insert_new(skipped, label),
    )


def load_tickets_from_bronze(warehouse: Warehouse, run_time: datetime) -> None:
    """Upsert unprocessed bronze writes into silver. The result matches a full refresh."""
    targets = [warehouse[catalog.TICKETS], warehouse[catalog.SKIPPED_TICKETS]]
    if unprocessed := warehouse[catalog.RAW_TICKETS].unseen_by(*targets):
        raw_tickets, label = unprocessed
        load_tickets(warehouse, raw_tickets, run_time, label)


def merge_recent_tickets(
    table: Table,
    raw_tickets: DataFrame,
    run_time: datetime,
    label: str = "rows",
    index: DataFrame | None = None,
) -> None:
    """Upsert ticket versions updated on or after the date of the table's high-water mark.

    This needs no state beyond the silver table, but misses late-arriving versions.
    Pass an ``index`` from ``build_ticket_index`` to skip parsing raw rows that are too old.
    """
    if table.exists():
        watermark = high_water_mark(table.read(), "updated_at")
        if index is not None:
            raw_tickets = _filter_fetched_or_updated_since(
                raw_tickets, index, watermark
            )
        raw_tickets = updated_since(raw_tickets, watermark)
    table.merge(with_loaded_at(get_latest_tickets(raw_tickets), run_time), label)


def publish_ticket_summary(
    table: Table, tickets: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the ticket summary after validating that its row count matches silver."""

    def validate_row_count(summary: DataFrame) -> None:
        counts = dict(
            count_rows({"gold": summary, "silver": tickets}, "layer").collect()
        )
        if counts["gold"] != counts["silver"]:
            raise QualityError(
                f"ticket_summary differs from silver in its row count: {counts}"
            )

    return table.replace(
        marts.ticket_summary(tickets, run_time), check=validate_row_count
    )


def publish_daily_metrics(
    table: Table, tickets: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the daily metrics after validating that no dates are missing."""
    return table.replace(
        marts.daily_metrics(tickets, run_time), check=require_every_day
    )


def publish_sla_performance(
    table: Table, tickets: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the SLA report after validating key uniqueness and percentage ranges."""
    report = marts.sla_performance(tickets, run_time)
    return table.replace(report, check=enforce("sla_performance", _SLA_RULES))


def require_every_day(daily: DataFrame) -> None:
    """Raise ``QualityError`` if the row count differs from the number of days in the date range."""
    expected_days = F.datediff(F.max("metric_date"), F.min("metric_date")) + 1
    if missing_days := daily.agg(expected_days - F.count("*")).first()[0]:
        raise QualityError(f"daily_metrics lacks {missing_days} days")


def _filter_fetched_or_updated_since(
    raw_tickets: DataFrame, index: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return raw rows emitted on or after the cutoff date, plus older rows updated since then.

    Only the older rows require a join. Few of them match, so the payloads need no shuffle.
    """
    cutoff_date = date_literal(cutoff)
    is_recent = F.to_date("_airbyte_emitted_at") >= cutoff_date
    is_older = ~is_recent | F.isnull("_airbyte_emitted_at")
    future_dated = index.filter(is_older & (F.to_date("updated_at") >= cutoff_date))
    row_ids = materialize(future_dated.selectExpr("_airbyte_ab_id AS row_id"))
    join_condition = F.col("_airbyte_ab_id").eqNullSafe(F.col("row_id"))
    older_rows = raw_tickets.filter(is_older).join(row_ids, join_condition, "left_semi")
    return raw_tickets.filter(is_recent).unionByName(older_rows)
