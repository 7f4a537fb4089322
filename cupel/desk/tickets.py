"""Parse, clean and label raw JSON ticket versions for the silver layer.

JSON parsing dominates the cost of any ticket job, and the optimizer cannot prune keys from a
strict parse. Callers therefore specify the columns they need, and only those keys are parsed.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.bronze.views import with_ticket_payload
from cupel.desk.terms import PRIORITY_LABELS, SOURCE_LABELS, STATUS_LABELS
from cupel.functions.casts import (
    map_code_to_label,
    read_boolean,
    read_int,
    read_long,
    read_timestamp,
)
from cupel.functions.text import clean
from cupel.functions.times import date_literal, timestamp_literal
from cupel.operators.ranking import latest_per_key
from cupel.operators.shapes import optimization_barrier, record
from cupel.sources.raw import EMISSION_ORDER
from cupel.sources.scratch import materialize

ColumnParser = Callable[[Column], Column]


def _make_label_parser(labels: Mapping[int, str]) -> ColumnParser:
    return lambda text: map_code_to_label(read_int(text), labels)


def _identity(text: Column) -> Column:
    return text


# Maps each silver column except ticket_id to its payload key and parser.
_COLUMN_SPECS: dict[str, tuple[str, ColumnParser]] = {
    "subject": ("subject", clean),
    "description": ("description", _identity),
    "status_code": ("status", read_int),
    "status_label": ("status", _make_label_parser(STATUS_LABELS)),
    "priority_code": ("priority", read_int),
    "priority_label": ("priority", _make_label_parser(PRIORITY_LABELS)),
    "source_code": ("source", read_int),
    "source_label": ("source", _make_label_parser(SOURCE_LABELS)),
    "ticket_type": ("type", clean),
    "category": ("category", clean),
    "sub_category": ("sub_category", clean),
    "item_category": ("item_category", clean),
    "requester_id": ("requester_id", read_long),
    "responder_id": ("responder_id", read_long),
    "group_id": ("group_id", read_long),
    "department_id": ("department_id", read_long),
    "is_escalated": ("is_escalated", read_boolean),
    "is_spam": ("spam", read_boolean),
    "created_at": ("created_at", read_timestamp),
    "updated_at": ("updated_at", read_timestamp),
    "due_by": ("due_by", read_timestamp),
    "first_response_due_by": ("fr_due_by", read_timestamp),
}
TICKET_COLUMNS = tuple(_COLUMN_SPECS)

_CASTS = (read_int, read_long, read_boolean, read_timestamp)
_CAST_BY_KEY = {"id": read_long} | {
    key: parser for key, parser in _COLUMN_SPECS.values() if parser in _CASTS
}


def ticket_versions(
    raw_tickets: DataFrame, columns: Sequence[str] = TICKET_COLUMNS
) -> DataFrame:
    """Return every ingested ticket version with a valid id, cast to the silver types."""
    return cast_ticket_fields(extract_ticket_fields(raw_tickets, columns), columns)


def get_latest_tickets(
    raw_tickets: DataFrame, columns: Sequence[str] = TICKET_COLUMNS
) -> DataFrame:
    """Return the most recently fetched version of each ticket, cast to the silver types."""
    return cast_ticket_fields(
        deduplicate_versions(extract_ticket_fields(raw_tickets, columns)), columns
    )


def extract_ticket_fields(
    raw_tickets: DataFrame, columns: Sequence[str] = TICKET_COLUMNS
) -> DataFrame:
    """Extract the uncast payload fields for ``columns`` from rows with a valid ``ticket_id``."""
    keys = _get_payload_keys(columns)
    return (
        with_ticket_payload(raw_tickets, ["id", *keys])
        .select(
            _parse_ticket_id(), *(f"payload.{key}" for key in keys), *EMISSION_ORDER
        )
        .filter("ticket_id IS NOT NULL")
    )


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep the most recently fetched version of each ticket."""
    return latest_per_key(versions, ["ticket_id"], EMISSION_ORDER)


def cast_ticket_fields(
    raw_fields: DataFrame, columns: Sequence[str] = TICKET_COLUMNS
) -> DataFrame:
    """Cast ``extract_ticket_fields`` output to silver columns; invalid values become null."""
    specs = {name: _COLUMN_SPECS[name] for name in columns}
    typed_columns = (
        parser(F.col(key)).alias(name) for name, (key, parser) in specs.items()
    )
    return raw_fields.select("ticket_id", *typed_columns, *EMISSION_ORDER)


def with_loaded_at(tickets: DataFrame, run_time: datetime) -> DataFrame:
    """Add the ``_silver_loaded_at`` audit column, set to the run time."""
    return tickets.withColumn("_silver_loaded_at", timestamp_literal(run_time))


def with_ticket_id(raw_tickets: DataFrame) -> DataFrame:
    """Add ``ticket_id`` to raw rows; it is null for rows that the silver load must skip."""
    parsed = with_ticket_payload(raw_tickets, ["id"])
    return parsed.withColumn("ticket_id", _parse_ticket_id()).drop("payload")


def split_latest_and_skipped(raw_tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``get_latest_tickets`` result and the skipped raw rows.

    A row is skipped unless it is a complete JSON object with a valid id. Both outputs share one
    eager parse: each skipped row gets its own deduplication key, so none are dropped.
    """
    keys = _get_payload_keys(TICKET_COLUMNS)
    versions = with_ticket_payload(raw_tickets, ["id", *keys]).withColumn(
        "ticket_id", _parse_ticket_id()
    )
    versions = versions.selectExpr(
        "ticket_id",
        *(f"payload.{key}" for key in keys),
        *EMISSION_ORDER,
        "if(ticket_id IS NULL, _airbyte_ab_id, NULL) AS skipped_row",
        "if(ticket_id IS NULL, _airbyte_data, NULL) AS _airbyte_data",
    )
    latest = materialize(
        latest_per_key(versions, ["ticket_id", "skipped_row"], EMISSION_ORDER)
    )
    skipped = latest.filter("ticket_id IS NULL")
    return (
        cast_ticket_fields(latest.filter("ticket_id IS NOT NULL")),
        skipped.select("_airbyte_ab_id", "_airbyte_data", "_airbyte_emitted_at"),
    )


def updated_since(raw_tickets: DataFrame, day: datetime) -> DataFrame:
    """Return the raw rows updated on or after ``day``, parsing only the ``updated_at`` key."""
    parsed = with_ticket_payload(raw_tickets, ["updated_at"])
    updated_on = F.to_date(read_timestamp(F.col("payload.updated_at")))
    return parsed.filter(updated_on >= date_literal(day)).drop("payload")


def find_schema_violations(raw_tickets: DataFrame) -> DataFrame:
    """Return the raw rows that violate the silver schema, each with a ``violations`` array."""

    def get_invalid_value(key: str) -> Column:
        text = F.col(f"payload.{key}")
        return F.when(F.isnull(_CAST_BY_KEY[key](text)), text)

    def build_violation(field: str, problem: str, raw_value: str) -> Column:
        return record(field=F.lit(field), problem=F.lit(problem), raw_value=raw_value)

    invalid_values = record(**{key: get_invalid_value(key) for key in _CAST_BY_KEY})
    value_paths = {key: f"unreadable.{key}" for key in _CAST_BY_KEY}
    is_object = F.isnotnull("payload")
    is_id_missing = F.isnull("payload.id")
    violations = F.array(
        F.when(
            ~is_object, build_violation("payload", "not_an_object", "_airbyte_data")
        ),
        F.when(
            is_object & is_id_missing, build_violation("id", "missing", "payload.id")
        ),
        *(
            F.when(F.isnotnull(path), build_violation(key, "unreadable", path))
            for key, path in value_paths.items()
        ),
    )
    return (
        with_ticket_payload(raw_tickets, list(_CAST_BY_KEY))
        .withColumn("unreadable", optimization_barrier(invalid_values))
        .filter(is_id_missing | F.isnotnull(F.coalesce(*value_paths.values())))
        .select(*raw_tickets.columns, F.array_compact(violations).alias("violations"))
    )


def _get_payload_keys(columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(_COLUMN_SPECS[name][0] for name in columns))


def _parse_ticket_id() -> Column:
    return read_long(F.col("payload.id")).alias("ticket_id")
