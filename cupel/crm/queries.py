"""Named queries for CRM contacts and deals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel import catalog
from cupel.crm import deals
from cupel.crm.contacts import merge_new_contacts
from cupel.identity.xref import CRM, enrich_with_staff
from cupel.plans.inputs import ModelInputs
from cupel.plans.two_loads import split_into_loads
from cupel.run_times import AS_OF
from cupel.sources.raw import EXTRACTION_ORDER
from cupel.sources.tables import Warehouse


def silver_contacts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run an initial and an incremental load of silver contacts and return the table."""
    table = Warehouse(spark, warehouse_dir)[catalog.CONTACTS]
    raw_contacts = ModelInputs(spark, data_dir).raw("raw_contacts")
    for available_rows, run_time in split_into_loads(
        raw_contacts, "_airbyte_loaded_at"
    ):
        merge_new_contacts(table, available_rows, run_time)
    return table.read().drop(*EXTRACTION_ORDER)


def silver_deals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert deals with owner staff keys into silver and return them with the owner's Graph ID."""
    inputs = ModelInputs(spark, data_dir)
    table = Warehouse(spark, warehouse_dir)[catalog.DEALS]
    staff_keys = inputs.staff_keys()
    table.merge(
        deals.silver_deals(inputs.deals(), inputs.mappings(staff_keys, [CRM]), as_of)
    )
    enriched = enrich_with_staff(
        table.read(), staff_keys, owner={"owner_ms_graph_id": "ms_graph_id"}
    )
    owner_columns = ["owner_staff_id", "owner_ms_graph_id"]
    return enriched.select(
        *deals.DEAL_COLUMNS, *owner_columns, "_source_updated_at", "_loaded_at"
    )


def sales_deals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of deals enriched with owner name, email and department."""
    table = Warehouse(spark, warehouse_dir)[catalog.SALES_DEALS]
    return table.replace(ModelInputs(spark, data_dir).sales_deals())


def deals_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal counts and amounts by owner department, close month and stage."""
    return deals.aggregate_by_department(ModelInputs(spark, data_dir).sales_deals())
