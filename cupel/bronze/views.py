"""Bronze views: stable column names over raw records, with no cleaning or deduplication."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.casts import read_long
from cupel.operators.payloads import text_fields_schema, with_json_object

# Raw user columns in view order: lineage, names, employment, contact, account.
_USER_COLUMNS = """
    _airbyte_raw_id _airbyte_extracted_at _airbyte_meta
    id givenName surname displayName mail userPrincipalName mailNickname
    jobTitle department companyName employeeId officeLocation
    mobilePhone businessPhones streetAddress city state postalCode country
    userType accountEnabled manager createdDateTime lastPasswordChangeDateTime
    preferredLanguage identities
""".split()
_COLUMN_NAME_OVERRIDES = {
    "id": "user_id",
    "lastPasswordChangeDateTime": "last_password_change",
}

# Ticket payload keys used by downstream models.
TICKET_KEYS = """
    id subject description status priority source
    requester_id responder_id group_id department_id
    category sub_category item_category type
    created_at updated_at due_by fr_due_by is_escalated spam
""".split()
_COLUMN_TO_JSON_KEY = {"ticket_id" if key == "id" else key: key for key in TICKET_KEYS}
TICKET_TEXT_COLUMNS = tuple(_COLUMN_TO_JSON_KEY)


def user_view(raw_users: DataFrame) -> DataFrame:
    """Return directory users with snake_case columns. ``manager`` is null if the source omits it."""
    if "manager" not in raw_users.columns:
        raw_users = raw_users.withColumn("manager", F.lit(None).cast("string"))
    return raw_users.selectExpr(
        *(f"{name} AS {_to_snake_case(name)}" for name in _USER_COLUMNS)
    )


def with_ticket_payload(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``payload`` struct of ``keys`` as strings, or null if the data is not a valid JSON object."""
    return with_json_object(df, "_airbyte_data", text_fields_schema(keys), "payload")


def ticket_view(
    raw_tickets: DataFrame, columns: Sequence[str] = TICKET_TEXT_COLUMNS
) -> DataFrame:
    """Return ticket fields as strings. Passing fewer ``columns`` lets the JSON parser skip the rest."""
    keys = [_COLUMN_TO_JSON_KEY[name] for name in columns]
    return with_ticket_payload(raw_tickets, keys).selectExpr(
        "_airbyte_ab_id",
        "_airbyte_emitted_at",
        *(f"payload.{key} AS {name}" for key, name in zip(keys, columns)),
        "_airbyte_data AS _raw_json",
    )


def with_ticket_id_text(raw_tickets: DataFrame) -> DataFrame:
    """Add ``ticket_id`` as the raw string from the payload."""
    parsed = with_ticket_payload(raw_tickets, ["id"])
    return parsed.withColumn("ticket_id", F.col("payload.id")).drop("payload")


def get_ticket_versions(
    raw_tickets: DataFrame, ticket_id: int, columns: Sequence[str]
) -> DataFrame:
    """Return all ``ticket_view`` rows for one ticket.

    A substring prefilter skips parsing payloads that contain neither the id's digits nor a
    Unicode-escaped digit.
    """
    raw_json = F.col("_airbyte_data")
    candidates = raw_tickets.filter(
        raw_json.contains(str(abs(ticket_id))) | raw_json.contains(r"\u003")
    )
    view = ticket_view(candidates, ["ticket_id", *columns]).drop("_raw_json")
    return view.filter(read_long(F.col("ticket_id")) == ticket_id)


def _to_snake_case(name: str) -> str:
    return _COLUMN_NAME_OVERRIDES.get(name) or re.sub("(?=[A-Z])", "_", name).lower()
