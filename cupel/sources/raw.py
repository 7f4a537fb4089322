"""Schemas and readers for the raw input tables, each a ``<name>.parquet`` file or directory."""

import re
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_literal
from cupel.operators.sizing import with_sized_shuffles
from cupel.session import size_shuffles
from cupel.sources import files

# Loads a raw table by name, regardless of where it is stored.
RawTables = Callable[[str], DataFrame]

# Columns that order the versions of a record; the row ID breaks timestamp ties.
EXTRACTION_ORDER = ("_airbyte_extracted_at", "_airbyte_raw_id")
EMISSION_ORDER = ("_airbyte_emitted_at", "_airbyte_ab_id")

# Fields of a directory user. The manager field is an object stored as a JSON string.
USER_FIELDS = {
    "id": "string",
    "displayName": "string",
    "givenName": "string",
    "surname": "string",
    "userPrincipalName": "string",
    "mail": "string",
    "mailNickname": "string",
    "jobTitle": "string",
    "department": "string",
    "companyName": "string",
    "employeeId": "string",
    "officeLocation": "string",
    "mobilePhone": "string",
    "streetAddress": "string",
    "city": "string",
    "state": "string",
    "postalCode": "string",
    "country": "string",
    "userType": "string",
    "preferredLanguage": "string",
    "createdDateTime": "string",
    "lastPasswordChangeDateTime": "string",
    "accountEnabled": "boolean",
    "businessPhones": "array<string>",
    "identities": "array<struct<signInType: string, issuer: string, issuerAssignedId: string>>",
    "manager": "string",
}


def to_ddl_schema(fields: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of field names to data types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


_LINEAGE_SCHEMA = "_airbyte_raw_id string, _airbyte_extracted_at timestamp_ntz"

SCHEMAS = {
    "raw_users": f"{_LINEAGE_SCHEMA}, _airbyte_meta string, {to_ddl_schema(USER_FIELDS)}",
    "raw_tickets": "_airbyte_ab_id string, _airbyte_data string, _airbyte_emitted_at timestamp_ntz",
    "raw_contacts": f"{_LINEAGE_SCHEMA}, _airbyte_loaded_at timestamp_ntz, _airbyte_data string",
    "raw_deals": (
        f"{_LINEAGE_SCHEMA}, deal_id string, deal_name string, amount decimal(18,2), stage string, "
        "close_date date, hubspot_owner_id string"
    ),
    "raw_deal_owners": f"{_LINEAGE_SCHEMA}, hubspot_owner_id string, email string, full_name string",
    "raw_issues": (
        f"{_LINEAGE_SCHEMA}, issue_id string, project_key string, status_name string, "
        "assignee string, reporter string, creator string"
    ),
    "raw_issue_users": f"{_LINEAGE_SCHEMA}, account_id string, email string, full_name string",
    "raw_desk_users": f"{_LINEAGE_SCHEMA}, account_id string, email string, full_name string",
    "desk_groups": "group_id string, group_name string",
    "erp_employees": (
        "erp_employee_id string, email string, job_title string, department string, "
        "phone string, hire_date date"
    ),
    "ticket_pages": "page_id bigint, synced_at timestamp_ntz, body string",
    "directory_pages": (
        "page_id bigint, stream_name string, synced_at timestamp_ntz, skip_token string, "
        "body string"
    ),
}

# The extraction timestamp column of each landed table.
FETCH_TIME_COLUMNS = {
    name: "_airbyte_emitted_at" if name == "raw_tickets" else "_airbyte_extracted_at"
    for name in SCHEMAS
    if name.startswith("raw_")
}


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return with_sized_shuffles(
        spark.read.schema(SCHEMAS[name]).parquet(raw_path(data_dir, name))
    )


def list_raw_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a table's files (``path``, ``length``, ``modificationTime``) without reading them."""
    return (
        spark.read.format("binaryFile").load(raw_path(data_dir, name)).drop("content")
    )


def read_raw_files(spark: SparkSession, name: str, paths: Iterable[str]) -> DataFrame:
    """Read specific files of an input table, escaping glob characters in their paths."""
    escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    return with_sized_shuffles(spark.read.schema(SCHEMAS[name]).parquet(*escaped_paths))


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, rate_limit: Mapping[str, int]
) -> DataFrame:
    """Read an input table as a file stream. ``rate_limit`` is Spark's per-trigger limit option."""
    path = raw_path(data_dir, name)
    size_shuffles(spark, files.size_in_bytes(spark, path))
    if files.is_file(spark, path):
        # The file stream source accepts a directory or a glob pattern, but not a plain file path.
        path = raw_path(data_dir, f"{{{name}}}")
    return spark.readStream.schema(SCHEMAS[name]).options(**rate_limit).parquet(path)


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Return a loader for the input tables in ``data_dir``, for models with multiple inputs."""
    return lambda name: read_raw(spark, data_dir, name)


def find_tables(spark: SparkSession, data_dir: str, prefix: str) -> dict[str, str]:
    """Return a name-to-path mapping of the tables in ``data_dir`` that start with ``prefix``."""
    paths = files.find(spark, raw_path(data_dir, f"{prefix}*"))
    return {path.rsplit("/", 1)[1].removesuffix(".parquet"): path for path in paths}


def filter_as_of(df: DataFrame, timestamp_col: str, as_of: datetime) -> DataFrame:
    """Filter an append-only table to the rows a load at ``as_of`` would have seen."""
    return df.filter(F.col(timestamp_col) <= timestamp_literal(as_of))
