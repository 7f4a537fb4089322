"""Build the staff golden record from the user directory: one clean row per internal person."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.keys import name_based_uuid
from cupel.functions.text import clean, email_address
from cupel.functions.times import timestamp_literal
from cupel.operators.joins import join_dimension
from cupel.operators.payloads import text_fields_schema, with_json_object
from cupel.operators.ranking import latest_per_key
from cupel.sources.raw import EXTRACTION_ORDER

STAFF_COLUMNS = """
    ms_graph_id staff_id erp_employee_id email first_name last_name display_name job_title
    department manager_staff_id manager_ms_graph_id phone is_active _source_updated_at
""".split()
AUDIT_COLUMNS = ["_loaded_at", "_updated_at"]

# Sort order for deduplicating account versions, and accounts that share an email.
ACCOUNT_ORDER_COLUMNS = ("_source_updated_at", "_airbyte_raw_id")

# Maps golden record columns to the directory columns they are cleaned from.
_SOURCE_COLUMN_MAP = {
    "erp_employee_id": "employee_id",
    "first_name": "given_name",
    "last_name": "surname",
    "display_name": "display_name",
    "job_title": "job_title",
    "department": "department",
}


def directory_accounts(users: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each account, cleaned, with its ``exclusion`` reason if any.

    Deduplication runs first, so a member who later became a guest is treated as a guest. With
    ``extra_keys``, one version is kept per account and combination of those columns.
    """
    keyed_users = users.withColumn("ms_graph_id", F.trim("user_id"))
    login = F.col("user_principal_name")
    exclusion = (
        F.when(login.isNull(), "no_login")
        .when(login.contains("#EXT#"), "external")
        .when(F.col("user_type") == "Guest", "guest")
    )
    return latest_per_key(
        keyed_users, ["ms_graph_id", *extra_keys], EXTRACTION_ORDER
    ).select(
        "ms_graph_id",
        *extra_keys,
        "user_principal_name",
        exclusion.alias("exclusion"),
        F.lower(F.coalesce(clean("mail"), F.trim(login))).alias("email"),
        *(clean(source).alias(name) for name, source in _SOURCE_COLUMN_MAP.items()),
        F.coalesce(clean("mobile_phone"), F.trim(F.get("business_phones", 0))).alias(
            "phone"
        ),
        # Some sources deliver the flag as a string.
        F.expr("string(account_enabled) IS DISTINCT FROM 'false' AS is_active"),
        "manager",
        F.expr("_airbyte_extracted_at AS _source_updated_at"),
        "_airbyte_raw_id",
    )


def deduplicate_internal_accounts(accounts: DataFrame) -> DataFrame:
    """Keep the latest internal account per email and add the ``staff_id`` used for new staff."""
    deduplicated = latest_per_key(
        accounts.filter("exclusion IS NULL"), ["email"], ACCOUNT_ORDER_COLUMNS
    )
    return deduplicated.withColumn("staff_id", name_based_uuid("staff", "ms_graph_id"))


def get_source_accounts(staff: DataFrame, users: DataFrame) -> DataFrame:
    """Return the account version that each stored staff row was built from."""
    version_keys = staff.selectExpr(
        "ms_graph_id", "_source_updated_at AS _airbyte_extracted_at"
    )
    keyed_users = users.withColumn("ms_graph_id", F.trim("user_id"))
    return directory_accounts(
        join_dimension(keyed_users, version_keys, version_keys.columns, "inner")
    )


def with_manager_id(df: DataFrame) -> DataFrame:
    """Add ``manager_id``, the raw id extracted from the ``manager`` JSON column."""
    parsed = with_json_object(df, "manager", text_fields_schema(["id"]), "manager_id")
    return parsed.withColumn("manager_id", F.col("manager_id.id"))


def with_cleaned_manager_id(people: DataFrame) -> DataFrame:
    """Add a cleaned ``manager_id``, which may refer to a guest, a leaver or an unknown account."""
    return with_manager_id(people).withColumn("manager_id", clean("manager_id"))


def resolve_managers(people: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each manager's directory id and staff id, or null if not found in ``candidates``."""
    managers = candidates.selectExpr(
        "ms_graph_id AS manager_id",
        "ms_graph_id AS manager_ms_graph_id",
        "staff_id AS manager_staff_id",
    )
    return join_dimension(
        with_cleaned_manager_id(people), managers, ["manager_id"]
    ).drop("manager_id")


def with_audit_columns(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set the ``_loaded_at`` and ``_updated_at`` audit columns to the run time."""
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(run_time)))


def build_golden_record(people: DataFrame, run_time: datetime) -> DataFrame:
    """Build the golden record for an initial load."""
    resolved = resolve_managers(people, people)
    return with_audit_columns(resolved.select(*STAFF_COLUMNS), run_time)


def build_staff_dimension(staff: DataFrame) -> DataFrame:
    """Denormalize the golden record for dashboards, adding full name and manager name and email."""
    managers = staff.selectExpr(
        "staff_id AS manager_staff_id",
        "display_name AS manager_display_name",
        "email AS manager_email",
    )
    return join_dimension(staff, managers, ["manager_staff_id"]).selectExpr(
        "ms_graph_id",
        "staff_id",
        "erp_employee_id",
        "email",
        "first_name",
        "last_name",
        "display_name",
        "concat(first_name, ' ', last_name) AS full_name",
        "job_title",
        "department",
        "manager_staff_id",
        "manager_display_name",
        "manager_email",
        "phone",
        "is_active",
        *AUDIT_COLUMNS,
    )


def find_excluded_accounts(accounts: DataFrame) -> DataFrame:
    """Return the accounts excluded from the golden record, each with the reason."""
    retained_accounts = deduplicate_internal_accounts(accounts).selectExpr(
        "email", "ms_graph_id AS winner"
    )
    return (
        join_dimension(accounts, retained_accounts, ["email"])
        .filter("exclusion IS NOT NULL OR winner != ms_graph_id")
        .selectExpr(
            "ms_graph_id",
            "user_principal_name",
            "coalesce(exclusion, 'duplicate_email') AS reason",
            "if(exclusion IS NULL, winner, NULL) AS kept_ms_graph_id",
        )
    )


def flag_service_accounts(staff: DataFrame) -> DataFrame:
    """Flag rows with neither a first nor a last name as service accounts."""
    return staff.selectExpr(
        "ms_graph_id",
        "email",
        "display_name",
        "is_active",
        "first_name IS NULL AND last_name IS NULL AS is_service_account",
    )


def enrich_from_erp(staff: DataFrame, erp_employees: DataFrame) -> DataFrame:
    """Prefer the ERP's employee id, title and department, and use its phone only as a fallback.

    ERP rows are deduplicated by email, keeping the latest hire. Unmatched ERP rows are ignored.
    """
    string_columns = ["erp_employee_id", "job_title", "department", "phone"]
    cleaned = erp_employees.withColumns(
        {
            "email": email_address("email"),
            **{name: clean(name) for name in string_columns},
        }
    )
    latest = latest_per_key(cleaned, ["email"], ["hire_date", *string_columns])
    erp = latest.select("email", F.struct("hire_date", *string_columns).alias("erp"))
    return staff.join(erp, "email", "left").selectExpr(
        "ms_graph_id",
        "email",
        "coalesce(erp.erp_employee_id, erp_employee_id) AS erp_employee_id",
        "coalesce(erp.job_title, job_title) AS job_title",
        "coalesce(erp.department, department) AS department",
        "coalesce(phone, erp.phone) AS phone",
        "erp.hire_date",
        "erp IS NOT NULL AS has_erp_match",
    )
