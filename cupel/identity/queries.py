"""Named queries for staff identity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel import catalog
from cupel.functions.times import timestamp_literal
from cupel.identity import clusters, loads, movements, org, staff, xref
from cupel.operators.sizing import materialize_if_expensive
from cupel.plans import two_loads
from cupel.plans.inputs import ModelInputs
from cupel.run_times import AS_OF, FIRST_LOAD
from cupel.sources.tables import Warehouse


def staff_golden_record(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the silver staff table in a full load: one row per person, with a surrogate key."""
    table = Warehouse(spark, warehouse_dir)[catalog.STAFF]
    return loads.rebuild_staff(table, ModelInputs(spark, data_dir).users(), as_of)


def staff_incremental_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the staff table after an initial load and an incremental merge of newer user rows."""
    return two_loads.build_merged_staff(Warehouse(spark, warehouse_dir), data_dir)


def staff_xref(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the insert-only mappings from staff keys to directory ids after two loads."""
    _, mappings = two_loads.build_merged_staff_and_xref(
        Warehouse(spark, warehouse_dir), data_dir
    )
    return mappings


def dim_staff(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the gold staff dimension, which includes full names and manager details."""
    dimension = staff.build_staff_dimension(
        materialize_if_expensive(ModelInputs(spark, data_dir).staff(as_of))
    )
    return Warehouse(spark, warehouse_dir)[catalog.DIM_STAFF].replace(dimension)


def xref_all_systems(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the silver cross-reference, mapping every source system's user ids to staff."""
    inputs = ModelInputs(spark, data_dir)
    table = Warehouse(spark, warehouse_dir)[catalog.XREF]
    people = inputs.people()
    mappings = xref.build_directory_mappings(people).unionByName(
        inputs.mappings(people, xref.SOURCE_SYSTEMS)
    )
    return loads.rebuild_mappings(table, mappings, as_of).drop("_updated_at")


def xref_owners_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the CRM owner mappings after two incremental loads.

    An owner whose new email matches no staff member keeps the existing mapping.
    """
    inputs = ModelInputs(spark, data_dir)
    table = Warehouse(spark, warehouse_dir)[catalog.XREF]
    people = inputs.staff_keys()
    owners = xref.union_account_versions(inputs.raw, [xref.CRM])
    in_first_load = F.col("_airbyte_extracted_at") <= timestamp_literal(FIRST_LOAD)
    for batch_filter, run_time in (
        (in_first_load, FIRST_LOAD),
        (~in_first_load, AS_OF),
    ):
        mappings = xref.match_by_email(
            xref.get_latest_emails(owners.filter(batch_filter)), people
        )
        loads.merge_mappings(table, mappings, run_time)
    return xref.filter_mappings_by_system(table.read(), xref.CRM).drop("surrogate_key")


def staff_erp_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the golden record enriched with ERP employee attributes."""
    inputs = ModelInputs(spark, data_dir)
    return staff.enrich_from_erp(inputs.people(), inputs.raw("erp_employees"))


def service_account_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the golden records that are service accounts or shared mailboxes."""
    return staff.flag_service_accounts(ModelInputs(spark, data_dir).people())


def staff_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory accounts excluded from the golden record, each with the reason."""
    return staff.find_excluded_accounts(
        staff.directory_accounts(ModelInputs(spark, data_dir).users())
    )


def staff_joiners_movers_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joiners, movers and leavers between consecutive full directory snapshots."""
    return movements.detect_snapshot_changes(ModelInputs(spark, data_dir).users())


def identity_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails duplicated by merges, and people with multiple accounts in one system."""
    inputs = ModelInputs(spark, data_dir)
    merged_staff = two_loads.build_merged_staff(Warehouse(spark), data_dir)
    return xref.find_key_conflicts(
        merged_staff, xref.get_current_accounts(inputs.raw), inputs.people()
    )


def staff_system_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mapped active staff and leavers who still have accounts, per department and system."""
    inputs = ModelInputs(spark, data_dir)
    people = inputs.people()
    return xref.compute_system_coverage(
        people, inputs.mappings(people, xref.SOURCE_SYSTEMS)
    )


def reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root and depth of each person's management chain, flagging cycles."""
    return org.resolve_reporting_lines(ModelInputs(spark, data_dir).staff())


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by current and historical emails to trace renames and rehires."""
    inputs = ModelInputs(spark, data_dir)
    return clusters.identity_clusters(
        inputs.users(), xref.union_account_versions(inputs.raw)
    )
