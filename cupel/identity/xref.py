"""The cross-reference that maps each source system's user ids to staff.

The systems share no common id, so this module matches accounts to staff once, by email. Silver
facts then carry only a ``staff_id``, and gold tables add names from the staff dimension.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.keys import xref_surrogate_key
from cupel.functions.ratios import percentage
from cupel.functions.text import email_address
from cupel.operators.joins import join_dimension, join_dimensions
from cupel.operators.ranking import latest_per_key
from cupel.operators.shapes import union_all
from cupel.sources.raw import EXTRACTION_ORDER, RawTables
from cupel.sources.scratch import materialize


@dataclass(frozen=True)
class SourceSystem:
    """A source system's canonical name and raw accounts table."""

    name: str
    accounts_table: str
    id_column: str
    is_versioned: bool = True


DIRECTORY = "microsoft_365"
DESK = SourceSystem("freshservice", "raw_desk_users", "account_id")
CRM = SourceSystem("hubspot", "raw_deal_owners", "hubspot_owner_id")
TRACKER = SourceSystem("jira", "raw_issue_users", "account_id")
ERP = SourceSystem("erp_legacy", "erp_employees", "erp_employee_id", is_versioned=False)
SOURCE_SYSTEMS = (DESK, CRM, TRACKER, ERP)

ACCOUNT_KEY = ("source_system", "source_user_id")


def union_account_versions(
    raw: RawTables, systems: Sequence[SourceSystem] = SOURCE_SYSTEMS
) -> DataFrame:
    """Union all rows of the systems' account tables, normalizing ``email``."""
    return union_all(
        raw(system.accounts_table).select(
            F.lit(system.name).alias("source_system"),
            F.col(system.id_column).alias("source_user_id"),
            *(EXTRACTION_ORDER if system.is_versioned else ()),
            email_address("email").alias("email"),
        )
        for system in systems
    )


def get_latest_emails(versions: DataFrame) -> DataFrame:
    """Return each account's latest email, or its maximum email if the rows have no timestamp."""
    order_columns = [
        name for name in (*EXTRACTION_ORDER, "email") if name in versions.columns
    ]
    return latest_per_key(versions, ACCOUNT_KEY, order_columns).select(
        *ACCOUNT_KEY, "email"
    )


def get_current_accounts(
    raw: RawTables, systems: Sequence[SourceSystem] = SOURCE_SYSTEMS
) -> DataFrame:
    """Return each account in the given systems with its current email."""
    return get_latest_emails(union_account_versions(raw, systems))


def match_by_email(accounts: DataFrame, staff: DataFrame) -> DataFrame:
    """Return a mapping for each account whose email matches an active or inactive staff member."""
    staff_keys = staff.select("email", "staff_id", "ms_graph_id")
    return _select_mapping_columns(
        join_dimension(accounts, staff_keys, ["email"], "inner")
    )


def build_directory_mappings(staff: DataFrame) -> DataFrame:
    """Build a mapping for each staff member's directory id."""
    account_columns = {
        "source_system": F.lit(DIRECTORY),
        "source_user_id": F.col("ms_graph_id"),
    }
    return _select_mapping_columns(staff.withColumns(account_columns))


def filter_mappings_by_system(xref: DataFrame, system: SourceSystem) -> DataFrame:
    """Filter the cross-reference to one source system."""
    return xref.filter(F.col("source_system") == system.name)


def resolve_staff_ids(
    facts: DataFrame, xref: DataFrame, system: SourceSystem, roles: Mapping[str, str]
) -> DataFrame:
    """Replace each role's source id column with ``<role>_staff_id``, which is null if unmapped."""
    mappings = filter_mappings_by_system(xref, system)
    dimensions = [
        (
            mappings.selectExpr(
                f"source_user_id AS {id_column}", f"staff_id AS {role}_staff_id"
            ),
            [id_column],
        )
        for role, id_column in roles.items()
    ]
    facts = facts.withColumns(
        {column: F.col(column).cast("string") for column in roles.values()}
    )
    return join_dimensions(facts, dimensions).drop(*roles.values())


def enrich_with_staff(
    facts: DataFrame, staff: DataFrame, **roles: Mapping[str, str]
) -> DataFrame:
    """Join staff attributes on ``<role>_staff_id``; each role maps aliases to staff columns."""
    dimensions = []
    for role, columns in roles.items():
        join_key = f"{role}_staff_id"
        select_exprs = (f"{source} AS {name}" for name, source in columns.items())
        dimensions.append(
            (staff.selectExpr(f"staff_id AS {join_key}", *select_exprs), [join_key])
        )
    added_columns = (name for columns in roles.values() for name in columns)
    return join_dimensions(facts, dimensions).select(*facts.columns, *added_columns)


def staff_column_aliases(prefix: str) -> dict[str, str]:
    """Return aliases of the staff columns shown in gold tables, for ``enrich_with_staff``."""
    return {
        f"{prefix}_name": "display_name",
        f"{prefix}_email": "email",
        f"{prefix}_department": "department",
        f"{prefix}_is_active": "is_active",
    }


def find_key_conflicts(
    stored_staff: DataFrame, accounts: DataFrame, staff: DataFrame
) -> DataFrame:
    """Find duplicate emails in stored staff, and people with multiple accounts in one system."""
    directory_accounts = stored_staff.select(
        F.lit(DIRECTORY).alias("source_system"),
        F.expr("ms_graph_id AS source_user_id"),
        "email",
    )
    matched_accounts = join_dimension(
        accounts, staff.select("email"), ["email"], "inner"
    )
    all_accounts = materialize(directory_accounts.unionByName(matched_accounts))
    keys = ["source_system", "email"]
    conflicts = (
        all_accounts.groupBy(*keys)
        .agg(F.count("*").alias("id_count"))
        .filter("id_count > 1")
    )
    sorted_ids = F.sort_array(F.collect_list("source_user_id")).alias("source_user_ids")
    return (
        join_dimension(all_accounts, conflicts, keys, "inner")
        .groupBy(*keys, "id_count")
        .agg(sorted_ids)
    )


def compute_system_coverage(staff: DataFrame, xref: DataFrame) -> DataFrame:
    """Count the active and inactive staff who have an account, per department and system."""
    # The set is bounded by the number of systems, regardless of how many accounts a person has.
    systems_by_staff = xref.groupBy("staff_id").agg(
        F.collect_set("source_system").alias("held")
    )
    all_systems = F.explode(F.array(*(F.lit(system.name) for system in SOURCE_SYSTEMS)))
    return (
        staff.join(systems_by_staff, "staff_id", "left")
        .select("department", "is_active", "held", all_systems.alias("source_system"))
        .withColumn("is_mapped", F.expr("array_contains(held, source_system)"))
        .groupBy("department", "source_system")
        .agg(
            F.count_if("is_active").alias("active_staff"),
            F.expr("count_if(is_mapped AND is_active) AS active_mapped"),
            F.expr("count_if(is_mapped AND NOT is_active) AS inactive_mapped"),
        )
        .withColumn(
            "coverage_pct", percentage(F.col("active_mapped"), F.col("active_staff"))
        )
    )


def _select_mapping_columns(df: DataFrame) -> DataFrame:
    surrogate_key = xref_surrogate_key(*ACCOUNT_KEY).alias("surrogate_key")
    return df.select(*ACCOUNT_KEY, surrogate_key, "staff_id", "ms_graph_id")
