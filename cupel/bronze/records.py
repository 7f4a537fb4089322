"""Conversion of page elements to bronze rows: typed directory records and raw JSON tickets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.bronze.pages import GROUPS, TICKETS, USERS, Feed, extract_records
from cupel.operators.payloads import JSON_TEXT, with_json_object
from cupel.sources.raw import USER_FIELDS, to_ddl_schema

_SERVICE_ERRORS = (
    "array<struct<`{}`: string, createdDateTime: string, isResolved: boolean, "
    "serviceInstance: string, errorDetail: string>>"
)

# Schema of a directory group record.
GROUP_FIELDS = {
    "id": "string",
    "displayName": "string",
    "description": "string",
    "mail": "string",
    "mailNickname": "string",
    "createdDateTime": "string",
    "renewedDateTime": "string",
    "membershipRule": "string",
    "membershipRuleProcessingState": "string",
    "onPremisesDomainName": "string",
    "onPremisesLastSyncDateTime": "string",
    "onPremisesNetBiosName": "string",
    "onPremisesSamAccountName": "string",
    "onPremisesSecurityIdentifier": "string",
    "securityIdentifier": "string",
    "visibility": "string",
    "isAssignableToRole": "boolean",
    "mailEnabled": "boolean",
    "onPremisesSyncEnabled": "boolean",
    "securityEnabled": "boolean",
    "creationOptions": "array<string>",
    "groupTypes": "array<string>",
    "proxyAddresses": "array<string>",
    "resourceBehaviorOptions": "array<string>",
    "resourceProvisioningOptions": "array<string>",
    "onPremisesProvisioningErrors": f"array<{JSON_TEXT}>",
    "serviceProvisioningErrors": _SERVICE_ERRORS.format("@odata.type"),
}


def user_rows(elements: DataFrame) -> DataFrame:
    """Return the fetched users of type ``Member``, with all ``raw_users`` columns."""
    fields = USER_FIELDS | {"manager": JSON_TEXT}
    members = _parse_typed_records(elements, USERS, fields).filter(
        "userType = 'Member'"
    )
    lineage = F.to_json(F.struct("page_id", "element_index"))
    return members.withColumn("_airbyte_meta", lineage).drop("element")


def group_rows(elements: DataFrame) -> DataFrame:
    """Return the fetched groups. On-premises errors have no fixed schema, so they stay JSON strings."""
    errors_column = "serviceProvisioningErrors"
    casts = {
        errors_column: F.col(errors_column).cast(_SERVICE_ERRORS.format("odata_type"))
    }
    return (
        _parse_typed_records(elements, GROUPS, GROUP_FIELDS)
        .withColumns(casts)
        .drop("element")
    )


def ticket_rows(elements: DataFrame) -> DataFrame:
    """Return the fetched tickets with all ``raw_tickets`` columns, preserving the full JSON payload."""
    return extract_records(elements, TICKETS).selectExpr(
        "page_id",
        "element_index",
        "row_id AS _airbyte_ab_id",
        "element AS _airbyte_data",
        "synced_at AS _airbyte_emitted_at",
    )


def _parse_typed_records(
    elements: DataFrame, feed: Feed, fields: Mapping[str, str]
) -> DataFrame:
    """Parse the records that have an id. A JSON type mismatch nulls only the affected field."""
    records = extract_records(elements, feed)
    return (
        with_json_object(
            records, "element", f"struct<{to_ddl_schema(fields)}>", "record"
        )
        .filter("record.id IS NOT NULL")
        .selectExpr(
            "page_id",
            "element_index",
            "row_id AS _airbyte_raw_id",
            "synced_at AS _airbyte_extracted_at",
            "record.*",
            "element",
        )
    )
