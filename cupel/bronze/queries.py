"""Named queries that ingest API pages and read or export bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cupel import catalog
from cupel.bronze import cursor, landing, listings, pages
from cupel.bronze.pages import GROUPS, TICKETS, USERS
from cupel.bronze.sources import load_sources
from cupel.bronze.views import (
    ticket_view,
    user_view,
    get_ticket_versions,
    with_ticket_id_text,
)
from cupel.functions.text import to_string_array
from cupel.identity.staff import with_manager_id
from cupel.operators.shapes import union_all
from cupel.plans.inputs import ModelInputs
from cupel.run_times import AS_OF, FIRST_LOAD
from cupel.sources.csv_export import export_csv
from cupel.sources.raw import raw_tables, read_raw
from cupel.sources.tables import Warehouse


def sync_directory_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the fetched directory user pages and return the typed bronze rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    landing.land_users(warehouse, read_raw(spark, data_dir, "directory_pages"))
    return with_manager_id(warehouse[catalog.RAW_USERS].read()).drop(
        "manager", "_airbyte_meta"
    )


def sync_directory_groups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the fetched directory group pages and return the typed bronze rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    landing.land_groups(warehouse, read_raw(spark, data_dir, "directory_pages"))
    return warehouse[catalog.RAW_GROUPS].read()


def sync_tickets_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the fetched tickets updated after the sync cursor and return the bronze rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    read_input = raw_tables(spark, data_dir)
    cursor.append_incremental_tickets(
        warehouse, read_input("ticket_pages"), read_input("raw_tickets")
    )
    ingested = with_ticket_id_text(
        cursor.with_updated_at(warehouse[catalog.RAW_TICKETS].read())
    )
    return ingested.select(
        "page_id",
        "element_index",
        "ticket_id",
        "updated_at",
        *read_input("raw_tickets").columns,
    )


def sync_directory_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the user and group listings with the latest complete syncs and return their union."""
    warehouse = Warehouse(spark, warehouse_dir)
    listings.refresh_listings(warehouse, read_raw(spark, data_dir, "directory_pages"))
    output_columns = "page_id element_index id displayName mail createdDateTime _airbyte_extracted_at"
    return union_all(
        warehouse[table]
        .read()
        .select(F.lit(feed.name).alias("stream_name"), *output_columns.split())
        for feed, table in (
            (USERS, catalog.LISTED_USERS),
            (GROUPS, catalog.LISTED_GROUPS),
        )
    )


def bronze_load_all_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all input tables in a backdated run, then a full run; return row counts and freshness."""
    warehouse = Warehouse(spark, warehouse_dir)
    runs = [
        load_sources(warehouse, data_dir, FIRST_LOAD, until=FIRST_LOAD),
        load_sources(warehouse, data_dir, AS_OF),
    ]
    return union_all(
        run.selectExpr(f"{run_no} AS run_no", "*")
        for run_no, run in enumerate(runs, start=1)
    )


def sync_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each directory sync fetched all its pages and is therefore a full snapshot."""
    return pages.check_sync_completeness(read_raw(spark, data_dir, "directory_pages"))


def sync_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate record ids for each feed and non-empty sync."""
    read_input = raw_tables(spark, data_dir)
    audits = []
    for feed, feed_pages in (
        (USERS, pages.filter_feed_pages(read_input("directory_pages"), USERS)),
        (GROUPS, pages.filter_feed_pages(read_input("directory_pages"), GROUPS)),
        (TICKETS, read_input("ticket_pages")),
    ):
        audit = pages.audit_record_keys(pages.explode_page_elements(feed_pages, feed))
        audits.append(audit.select(F.lit(feed.name).alias("stream_name"), "*"))
    return union_all(audits)


def bronze_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw directory users with stable column names and register temp view ``bronze_users``."""
    view = user_view(ModelInputs(spark, data_dir).raw("raw_users"))
    view.createOrReplaceTempView("bronze_users")
    return view


def bronze_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw ticket fields as strings and register temp view ``bronze_tickets``."""
    view = ticket_view(ModelInputs(spark, data_dir).raw("raw_tickets"))
    view.createOrReplaceTempView("bronze_tickets")
    return view


def raw_ticket_lookup(
    spark: SparkSession, data_dir: str, ticket_id: int = 1
) -> DataFrame:
    """Return every ingested version of a ticket, for tracing a metric back to the API response."""
    raw_tickets = ModelInputs(spark, data_dir).raw("raw_tickets")
    return get_ticket_versions(
        raw_tickets, ticket_id, ["subject", "status", "created_at"]
    )


def export_users_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the raw users to CSV and return the rows read back from the exported files."""
    export_dir = Warehouse(spark, warehouse_dir).path("exports", "raw_users")
    return export_csv(ModelInputs(spark, data_dir).raw("raw_users"), export_dir)
