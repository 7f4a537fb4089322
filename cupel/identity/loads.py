"""Full and incremental loads for the staff and cross-reference tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.keys import name_based_uuid
from cupel.functions.times import timestamp_literal
from cupel.identity import xref
from cupel.identity.staff import (
    AUDIT_COLUMNS,
    STAFF_COLUMNS,
    directory_accounts,
    deduplicate_internal_accounts,
    resolve_managers,
    with_audit_columns,
)
from cupel.operators.merge import (
    high_water_mark,
    preserve_stored_values,
    filter_new_keys,
    upsert_by_key,
)
from cupel.operators.ranking import latest_per_key
from cupel.quality.rules import Unique, enforce
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table
from cupel.threads import run_concurrently

_MAX_SOURCE_USER_ID_LENGTH = 500

_enforce_unique_accounts = enforce(
    "xref", [Unique("account", together=xref.ACCOUNT_KEY)]
)


def rebuild_staff(table: Table, users: DataFrame, run_time: datetime) -> DataFrame:
    """Overwrite the staff table with a full load, preserving existing surrogate keys."""
    people = _assign_staff_ids(users, table.read_if_exists(), run_time)
    return table.replace(
        resolve_managers(people, people).select(*STAFF_COLUMNS, *AUDIT_COLUMNS)
    )


def merge_staff(table: Table, users: DataFrame, run_time: datetime) -> None:
    """Upsert the internal accounts in ``users`` into the staff table.

    Leavers are retained so that historical facts still resolve to a staff row. Managers are
    resolved against both incoming and existing rows.
    """
    existing = table.read_if_exists()
    people = _assign_staff_ids(users, existing, run_time)
    id_columns = ["ms_graph_id", "staff_id"]
    existing_ids = None if existing is None else existing.select(*id_columns)
    candidates = upsert_by_key(existing_ids, people.select(*id_columns), table.keys)
    table.merge(
        resolve_managers(people, candidates).select(*STAFF_COLUMNS, *AUDIT_COLUMNS)
    )


def merge_new_staff(table: Table, users: DataFrame, run_time: datetime) -> None:
    """Upsert only rows extracted after the high-water mark; older late-arriving rows are missed."""
    if table.exists():
        watermark = high_water_mark(table.read(), "_source_updated_at")
        users = users.filter(
            F.col("_airbyte_extracted_at") > timestamp_literal(watermark)
        )
    merge_staff(table, users, run_time)


def insert_directory_mappings(
    table: Table, staff: DataFrame, run_time: datetime
) -> None:
    """Insert a directory id mapping for each staff row without one; mappings are never updated."""
    mappings = xref.build_directory_mappings(staff).select(
        "surrogate_key",
        name_based_uuid("mapping", "surrogate_key").alias("id"),
        "staff_id",
        "source_system",
        F.substring("source_user_id", 1, _MAX_SOURCE_USER_ID_LENGTH).alias(
            "source_user_id"
        ),
    )
    table.insert_new(with_audit_columns(mappings, run_time))


def rebuild_mappings(
    table: Table, mappings: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the cross-reference table, failing if an account maps to multiple people."""
    updates = mappings.withColumn("_updated_at", timestamp_literal(run_time))
    return table.replace(updates, check=_enforce_unique_accounts)


def merge_mappings(table: Table, mappings: DataFrame, run_time: datetime) -> None:
    """Upsert mappings by system and user id, failing if an account maps to multiple people."""
    updates = mappings.withColumn("_updated_at", timestamp_literal(run_time))
    table.merge(updates, check=_enforce_unique_accounts)


def rematch_accounts(
    table: Table,
    stale_table: Table,
    accounts: DataFrame,
    staff: DataFrame,
    run_time: datetime,
) -> None:
    """Rematch all accounts to staff and upsert the new or changed mappings.

    An email that is still on a leaver's row resolves to its current owner. An existing mapping
    whose account no longer matches anyone is retained so that historical records still resolve,
    and is written to ``stale_table`` for manual review.
    """
    email_owners = latest_per_key(
        staff, ["email"], ["_source_updated_at", "_updated_at", "ms_graph_id"]
    )
    matched = xref.build_directory_mappings(staff).unionByName(
        xref.match_by_email(accounts, email_owners)
    )
    updates = matched.withColumn("_updated_at", timestamp_literal(run_time))
    unmatched = updates.limit(0)
    if table.exists():
        updates = materialize(updates)
        unmatched = filter_new_keys(table.read(), updates, table.keys)
    run_concurrently(
        table.spark,
        lambda: table.merge_changed(
            updates, ["_updated_at"], check=_enforce_unique_accounts
        ),
        lambda: stale_table.replace(unmatched),
    )


def _assign_staff_ids(
    users: DataFrame, existing: DataFrame | None, run_time: datetime
) -> DataFrame:
    """Build the staff rows for a load, reusing existing keys before managers are resolved."""
    people = with_audit_columns(
        deduplicate_internal_accounts(directory_accounts(users)), run_time
    )
    return materialize(
        preserve_stored_values(
            people, existing, ["ms_graph_id"], ["staff_id", "_loaded_at"]
        )
    )
