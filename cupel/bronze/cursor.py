"""Cursor-based incremental ticket sync that ingests only tickets updated after the cursor."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel import catalog
from cupel.bronze.landing import PageIngestion
from cupel.bronze.pages import TICKETS, select_pages
from cupel.bronze.records import ticket_rows
from cupel.bronze.views import with_ticket_payload
from cupel.functions.casts import read_timestamp
from cupel.functions.times import timestamp_literal
from cupel.operators.joins import join_dimension
from cupel.operators.merge import high_water_mark
from cupel.operators.shapes import union_all
from cupel.sources.scratch import materialize
from cupel.sources.tables import Warehouse
from cupel.threads import run_concurrently

# Inclusive lower bound on updated_at for the initial sync, when no tickets have been ingested yet.
SYNC_START = datetime(2023, 1, 1)


def append_incremental_tickets(
    warehouse: Warehouse, ticket_pages: DataFrame, history: DataFrame
) -> None:
    """Append, for each sync, the tickets updated after the high-water mark of earlier data.

    ``history`` holds the previously ingested raw tickets, or their ``build_ticket_index`` output;
    it is only read when no cursor is stored. Each page is filtered by the cursor in effect before
    its own sync, even if the page arrives late.
    """
    cursor_table = warehouse[catalog.TICKET_CURSOR]
    stored_cursors = cursor_table.read_if_exists()
    ingestion, initial_cursor = run_concurrently(
        warehouse.spark,
        lambda: PageIngestion(warehouse, TICKETS, ticket_pages, catalog.RAW_TICKETS),
        lambda: (
            _get_max_updated_at(history)
            if stored_cursors is None
            else _get_initial_cursor(stored_cursors)
        ),
    )
    if ingestion.is_needless():
        return
    fetched = with_updated_at(ticket_rows(ingestion.elements))
    updates = [
        select_pages(ingestion.elements).select("synced_at"),
        fetched.selectExpr("_airbyte_emitted_at AS synced_at", "updated_at"),
    ]
    if stored_cursors is not None:
        updates.append(
            stored_cursors.selectExpr("synced_at", "cursor_after AS updated_at")
        )
    sync_cursors = materialize(
        _compute_sync_cursors(
            union_all(updates), initial_cursor or _get_max_updated_at(history)
        )
    )
    lower_bounds = sync_cursors.selectExpr(
        "synced_at AS _airbyte_emitted_at", "cursor_before"
    )
    updated_tickets = join_dimension(
        fetched, lower_bounds, ["_airbyte_emitted_at"]
    ).filter("updated_at > cursor_before")
    ingestion.store(updated_tickets.select(*fetched.columns).drop("updated_at"))
    cursor_table.replace(sync_cursors)
    ingestion.finish()


def with_updated_at(raw_tickets: DataFrame) -> DataFrame:
    """Add the cursor column ``updated_at``, parsed from the payload even if the ticket has no id."""
    parsed = with_ticket_payload(raw_tickets, ["updated_at"])
    updated_at = read_timestamp(F.col("payload.updated_at"))
    return parsed.withColumn("updated_at", updated_at).drop("payload")


def build_ticket_index(bronze_tickets: DataFrame) -> DataFrame:
    """Replace each bronze row's payload with its raw ``ticket_id`` string and ``updated_at``."""
    parsed = with_ticket_payload(bronze_tickets, ["id", "updated_at"])
    updated_at = read_timestamp(F.col("payload.updated_at"))
    indexed = parsed.withColumns(
        {"ticket_id": F.col("payload.id"), "updated_at": updated_at}
    )
    return indexed.drop("payload", "_airbyte_data")


def _get_initial_cursor(cursors: DataFrame) -> datetime | None:
    return cursors.agg(F.min("cursor_before")).first()[0]


def _get_max_updated_at(history: DataFrame) -> datetime:
    default_cursor = SYNC_START - timedelta(microseconds=1)
    timestamped = (
        history if "updated_at" in history.columns else with_updated_at(history)
    )
    return high_water_mark(timestamped, "updated_at", default_cursor)


def _compute_sync_cursors(updates: DataFrame, initial_cursor: datetime) -> DataFrame:
    """Compute the cursor value before and after each sync.

    The cursor is a running maximum of ``updated_at``, so syncs need not be processed sequentially.
    """
    cumulative_window = Window.orderBy("synced_at")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    min_cursor = timestamp_literal(initial_cursor)
    return (
        updates.groupBy("synced_at")
        .agg(F.max("updated_at").alias("newest"))
        .select(
            "synced_at",
            F.greatest(min_cursor, F.max("newest").over(preceding_window)).alias(
                "cursor_before"
            ),
            F.greatest(min_cursor, F.max("newest").over(cumulative_window)).alias(
                "cursor_after"
            ),
        )
    )
