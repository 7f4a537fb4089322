"""Reports that join work items to staff through the account cross-reference.

Work items are aggregated per account before joining, so a high-volume monitoring or house account
is reduced to a single row and does not skew the join.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.desk import terms
from cupel.functions.ratios import percentage
from cupel.identity.org import roll_up_by_manager
from cupel.identity.xref import ACCOUNT_KEY, DESK, enrich_with_staff, resolve_staff_ids
from cupel.operators.joins import join_dimension
from cupel.operators.merge import filter_new_keys

DEPARTMENT_SLA_INPUT_COLUMNS = (
    "requester_id status_label created_at updated_at due_by".split()
)

_ACTIVITY_MEASURES = {
    "tickets_requested": "count_if(user_role = 'requester')",
    "tickets_assigned": "count_if(user_role = 'agent')",
    "open_tickets_assigned": "count_if(user_role = 'agent' AND is_unfinished)",
    "deals_owned": "count_if(user_role = 'owner')",
    "deal_amount": "sum(amount)",
    "issues_assigned": "count_if(user_role = 'assignee')",
    "issues_reported": "count_if(user_role = 'reporter')",
    "issues_created": "count_if(user_role = 'creator')",
}
_OPEN_TICKET_MEASURES = {
    "open_tickets_requested": "count_if(user_role = 'requester')",
    "open_tickets_assigned": "count_if(user_role = 'agent')",
}


def staff_activity(staff: DataFrame, xref: DataFrame, roles: DataFrame) -> DataFrame:
    """Aggregate ticket, deal and issue metrics per staff member across all their accounts."""
    return (
        _with_role_measures(staff, xref, roles, _ACTIVITY_MEASURES)
        .withColumn("deal_amount", F.col("deal_amount").cast("decimal(28,2)"))
        .select("ms_graph_id", "email", "department", "is_active", *_ACTIVITY_MEASURES)
    )


def manager_rollup(
    staff: DataFrame, xref: DataFrame, ticket_roles: DataFrame
) -> DataFrame:
    """Roll up headcount and open tickets over each manager's reporting hierarchy."""
    with_tickets = _with_role_measures(
        staff, xref, ticket_roles.filter("is_unfinished"), _OPEN_TICKET_MEASURES
    )
    return roll_up_by_manager(with_tickets, list(_OPEN_TICKET_MEASURES))


def work_of_inactive_staff(
    dim_staff: DataFrame, xref: DataFrame, roles: DataFrame
) -> DataFrame:
    """Return open work items of deactivated staff, with the manager who can reassign them."""
    inactive_staff = dim_staff.filter("NOT is_active").select(
        "staff_id", "email", "manager_email"
    )
    open_assignments = roles.filter(
        "is_unfinished AND user_role IN ('agent', 'owner', 'assignee')"
    )
    inactive_accounts = join_dimension(xref, inactive_staff, ["staff_id"], "inner")
    return join_dimension(
        open_assignments, inactive_accounts, ACCOUNT_KEY, "inner"
    ).select("work_type", "work_id", "ms_graph_id", "email", "manager_email")


def mapping_gaps(xref: DataFrame, accounts: DataFrame, roles: DataFrame) -> DataFrame:
    """Return referenced user IDs that match no staff record, with the reason the lookup failed."""
    record_counts = roles.groupBy(*ACCOUNT_KEY, "user_role").agg(
        F.count("*").alias("record_count")
    )
    reason = (
        F.when(F.isnull("is_known"), "unknown_account")
        .when(F.isnull("email"), "no_email")
        .otherwise("no_staff_match")
    )
    return (
        filter_new_keys(record_counts, xref, ACCOUNT_KEY)
        .join(accounts.withColumn("is_known", F.lit(True)), list(ACCOUNT_KEY), "left")
        .withColumn("reason", reason)
        .select(
            "source_system", "user_role", "source_user_id", "reason", "record_count"
        )
    )


def sla_by_requester_department(
    staff: DataFrame, xref: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute monthly ticket volume and resolution SLA compliance by requester department."""
    month_start = F.trunc(F.to_date("created_at"), "month").alias("month_start")
    per_requester = (
        tickets.groupBy(month_start, "requester_id")
        .agg(
            F.count("*").alias("total"),
            F.count_if(terms.is_finished()).alias("finished"),
            F.count_if(terms.met_resolution_sla()).alias("met"),
        )
        .withColumn("has_requester", F.isnotnull("requester_id"))
    )
    with_staff_ids = resolve_staff_ids(
        per_requester, xref, DESK, {"requester": "requester_id"}
    )
    return (
        enrich_with_staff(with_staff_ids, staff, requester={"department": "department"})
        .groupBy("month_start", "department")
        .agg(
            F.sum("total").alias("total_tickets"),
            F.count_if("has_requester").alias("requesters"),
            F.sum("finished").alias("finished_tickets"),
            F.sum("met").alias("resolution_sla_met"),
            percentage(F.sum("met"), F.sum("finished")).alias("resolution_sla_pct"),
        )
    )


def _with_role_measures(
    staff: DataFrame, xref: DataFrame, roles: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Join additive ``measures`` over ``roles`` to staff, filling 0 for staff with no roles."""
    per_account = roles.groupBy(*ACCOUNT_KEY).agg(
        *(F.expr(f"{measure} AS {name}") for name, measure in measures.items())
    )
    per_person = (
        per_account.join(xref, list(ACCOUNT_KEY))
        .groupBy("staff_id")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
    )
    return staff.join(per_person, "staff_id", "left").fillna(dict.fromkeys(measures, 0))
