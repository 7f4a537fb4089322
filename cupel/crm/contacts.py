"""Parse raw CRM contact JSON into typed records and load them into silver."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.casts import read_timestamp
from cupel.functions.times import timestamp_literal
from cupel.operators.merge import high_water_mark
from cupel.operators.payloads import text_fields_schema, with_json_object
from cupel.operators.ranking import latest_per_key
from cupel.sources.raw import EXTRACTION_ORDER
from cupel.sources.tables import Table

# JSON fields extracted from each contact payload.
CONTACT_KEYS = (
    "Id",
    "Email",
    "FirstName",
    "LastName",
    "CreatedDate",
    "LastModifiedDate",
)

_LOADED_AT = "_dbt_loaded_at"


def get_latest_contacts(raw_contacts: DataFrame) -> DataFrame:
    """Return the latest version of each contact, skipping payloads without an ID."""
    parsed = with_json_object(
        raw_contacts, "_airbyte_data", text_fields_schema(CONTACT_KEYS), "contact"
    )
    versions = parsed.select("contact.*", *EXTRACTION_ORDER).filter("Id IS NOT NULL")
    return latest_per_key(versions, ["Id"], EXTRACTION_ORDER).select(
        F.expr("Id AS contact_id"),
        F.expr("Email AS email"),
        F.expr("FirstName AS first_name"),
        F.expr("LastName AS last_name"),
        read_timestamp(F.col("CreatedDate")).alias("created_at"),
        read_timestamp(F.col("LastModifiedDate")).alias("updated_at"),
        *EXTRACTION_ORDER,
    )


def load_contacts_from_bronze(table: Table, bronze: Table, run_time: datetime) -> None:
    """Upsert unprocessed bronze writes into silver. The result matches a full refresh."""
    if unprocessed := bronze.unseen_by(table):
        raw_contacts, label = unprocessed
        table.merge_newer(
            _prepare_silver_contacts(raw_contacts, run_time), EXTRACTION_ORDER, label
        )


def merge_new_contacts(
    table: Table, raw_contacts: DataFrame, run_time: datetime
) -> None:
    """Upsert rows extracted since the last load. Late-arriving older rows are missed."""
    if table.exists():
        watermark = high_water_mark(table.read(), _LOADED_AT)
        raw_contacts = raw_contacts.filter(
            F.col("_airbyte_extracted_at") > timestamp_literal(watermark)
        )
    table.merge(_prepare_silver_contacts(raw_contacts, run_time))


def _prepare_silver_contacts(raw_contacts: DataFrame, run_time: datetime) -> DataFrame:
    return get_latest_contacts(raw_contacts).withColumn(
        _LOADED_AT, timestamp_literal(run_time)
    )
