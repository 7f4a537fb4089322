"""Named queries for staff and their work items across source systems."""

from pyspark.sql import DataFrame, SparkSession

from cupel import catalog
from cupel.identity.xref import (
    CRM,
    DESK,
    TRACKER,
    get_current_accounts,
    enrich_with_staff,
)
from cupel.plans.inputs import ModelInputs
from cupel.run_times import AS_OF
from cupel.sources.tables import Warehouse
from cupel.workforce import issues, reports, roles

_WORK_SYSTEMS = (DESK, CRM, TRACKER)


def silver_issues(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge issues with staff keys into silver and return them with each role's directory ID."""
    inputs = ModelInputs(spark, data_dir)
    table = Warehouse(spark, warehouse_dir)[catalog.ISSUES]
    staff = inputs.staff_keys()
    table.merge(
        issues.silver_issues(inputs.issues(), inputs.mappings(staff, [TRACKER]))
    )
    role_fields = {
        role: {f"{role}_ms_graph_id": "ms_graph_id"} for role in issues.ISSUE_ROLES
    }
    enriched = enrich_with_staff(table.read(), staff, **role_fields)
    role_columns = (
        f"{role}_{key}" for role in role_fields for key in ("staff_id", "ms_graph_id")
    )
    return enriched.select(*issues.ISSUE_COLUMNS, *role_columns, "_source_updated_at")


def mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user IDs on tickets, deals and issues that match no staff record, with the reason."""
    inputs = ModelInputs(spark, data_dir)
    accounts = get_current_accounts(inputs.raw, _WORK_SYSTEMS)
    xref = inputs.mappings(inputs.people(), _WORK_SYSTEMS)
    return reports.mapping_gaps(xref, accounts, inputs.roles())


def staff_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of ticket, deal and issue metrics per staff member."""
    inputs = ModelInputs(spark, data_dir)
    staff = inputs.people()
    return reports.staff_activity(
        staff, inputs.mappings(staff, _WORK_SYSTEMS), inputs.roles()
    )


def inactive_staff_open_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open work items still assigned to deactivated staff, with their manager."""
    inputs = ModelInputs(spark, data_dir)
    dim_staff, xref = inputs.staff_lookups(_WORK_SYSTEMS, AS_OF)
    return reports.work_of_inactive_staff(dim_staff, xref, inputs.roles())


def sla_by_requester_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ticket volume and SLA compliance by requester department."""
    inputs = ModelInputs(spark, data_dir)
    staff = inputs.people()
    tickets = inputs.tickets(*reports.DEPARTMENT_SLA_INPUT_COLUMNS)
    return reports.sla_by_requester_department(
        staff, inputs.mappings(staff, [DESK]), tickets
    )


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and open tickets over each manager's reporting hierarchy."""
    inputs = ModelInputs(spark, data_dir)
    ticket_roles = roles.ticket_roles(inputs.tickets(*roles.TICKET_INPUT_COLUMNS))
    xref = inputs.mappings(inputs.people(), [DESK])
    return reports.manager_rollup(inputs.staff(), xref, ticket_roles)
