"""Deal transformations: resolve owner staff IDs in silver and add owner details in gold."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_literal
from cupel.identity.xref import (
    CRM,
    enrich_with_staff,
    resolve_staff_ids,
    staff_column_aliases,
)
from cupel.operators.ranking import latest_per_key
from cupel.sources.raw import EXTRACTION_ORDER

DEAL_COLUMNS = ("deal_id", "deal_name", "amount", "stage", "close_date")
DEAL_ROLES = {"owner": CRM.id_column}


def current_deals(raw_deals: DataFrame) -> DataFrame:
    """Return the latest version of each deal."""
    return latest_per_key(raw_deals, ["deal_id"], EXTRACTION_ORDER)


def link_owners(deals: DataFrame, xref: DataFrame) -> DataFrame:
    """Replace the CRM owner ID with ``owner_staff_id``, keeping deals with unmapped owners."""
    return resolve_staff_ids(deals, xref, CRM, DEAL_ROLES)


def silver_deals(
    latest_deals: DataFrame, xref: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the silver deal rows, which reference the owner by staff key only."""
    return link_owners(latest_deals, xref).select(
        *DEAL_COLUMNS,
        "owner_staff_id",
        F.expr("_airbyte_extracted_at AS _source_updated_at"),
        timestamp_literal(run_time).alias("_loaded_at"),
    )


def sales_deals(
    linked_deals: DataFrame, staff: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Enrich linked deals with owner details, sourced exclusively from the staff record."""
    deals = linked_deals.select(*DEAL_COLUMNS, *keep, "owner_staff_id")
    enriched = enrich_with_staff(deals, staff, owner=staff_column_aliases("deal_owner"))
    return enriched.drop("owner_staff_id")


def aggregate_by_department(sales: DataFrame) -> DataFrame:
    """Aggregate deal count, owner count and amount by owner department, close month and stage."""
    close_month = F.trunc("close_date", "month").alias("close_month")
    return sales.groupBy("deal_owner_department", close_month, "stage").agg(
        F.count("*").alias("deal_count"),
        F.count_distinct("deal_owner_email").alias("owner_count"),
        F.sum("amount").alias("total_amount"),
    )
