"""Named queries that run a streaming job over all available input and return its output table.

When rerun with the same ``warehouse_dir``, each query reads only files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from cupel import catalog
from cupel.bronze.views import with_ticket_id_text
from cupel.sources.raw import EXTRACTION_ORDER
from cupel.sources.tables import Warehouse
from cupel.streaming.jobs import StreamingJobs


def stream_land_tickets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming page exactly once and return the bronze tickets."""
    warehouse = Warehouse(spark, warehouse_dir)
    StreamingJobs(warehouse, data_dir).land_tickets().awaitTermination()
    return with_ticket_id_text(warehouse[catalog.RAW_TICKETS].read()).select(
        "page_id",
        "element_index",
        "ticket_id",
        "_airbyte_ab_id",
        "_airbyte_data",
        "_airbyte_emitted_at",
    )


def stream_upsert_tickets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert bronze rows, which may arrive out of order, and return the silver tickets."""
    warehouse = Warehouse(spark, warehouse_dir)
    StreamingJobs(warehouse, data_dir).upsert_tickets().awaitTermination()
    return warehouse[catalog.LIVE_TICKETS].read().drop("_airbyte_ab_id")


def stream_upsert_staff(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert incoming directory rows, keeping keys stable, and return the golden record."""
    warehouse = Warehouse(spark, warehouse_dir)
    StreamingJobs(warehouse, data_dir).upsert_staff().awaitTermination()
    return warehouse[catalog.LIVE_STAFF].read()


def stream_sales_deals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich incoming deal changes with owner details and return the gold deals."""
    warehouse = Warehouse(spark, warehouse_dir)
    StreamingJobs(warehouse, data_dir).sales_deals().awaitTermination()
    return warehouse[catalog.LIVE_SALES_DEALS].read().drop(*EXTRACTION_ORDER)


def stream_open_backlog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return open ticket counts per group and priority, decremented as tickets close or move."""
    warehouse = Warehouse(spark, warehouse_dir)
    StreamingJobs(warehouse, data_dir).open_backlog().awaitTermination()
    return warehouse[catalog.LIVE_OPEN_BACKLOG].read()


def stream_sync_volume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return counts of landed rows, invalid payloads and distinct tickets per sync date."""
    warehouse = Warehouse(spark, warehouse_dir)
    StreamingJobs(warehouse, data_dir).sync_volume().awaitTermination()
    return warehouse[catalog.LIVE_SYNC_VOLUME].read()
