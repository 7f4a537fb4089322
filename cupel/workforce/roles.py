"""Unpivot tickets, deals and issues into a common schema with one row per role assignment.

The columns are ``source_system``, ``user_role``, ``source_user_id``, ``work_type``, ``work_id``
and ``is_unfinished``; deals also have an ``amount``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.crm.deals import DEAL_ROLES
from cupel.desk import terms
from cupel.desk.marts import TICKET_ROLES
from cupel.identity.xref import CRM, DESK, TRACKER, SourceSystem
from cupel.operators.shapes import explode_records, record, union_all
from cupel.workforce.issues import ISSUE_ROLES

TICKET_INPUT_COLUMNS = ("status_label", *TICKET_ROLES.values())


def ticket_roles(tickets: DataFrame) -> DataFrame:
    """Return the requester and agent assignments of current tickets."""
    return _explode_roles(tickets, DESK, TICKET_ROLES, "ticket", terms.is_open())


def all_roles(tickets: DataFrame, deals: DataFrame, issues: DataFrame) -> DataFrame:
    """Union current role assignments from all systems. A null stage or status counts as open."""
    deal_is_open = F.expr("stage IS NULL OR stage NOT IN ('closed_won', 'closed_lost')")
    issue_is_open = F.expr("status_name IS DISTINCT FROM 'Done'")
    return union_all(
        [
            ticket_roles(tickets),
            _explode_roles(deals, CRM, DEAL_ROLES, "deal", deal_is_open, "amount"),
            _explode_roles(issues, TRACKER, ISSUE_ROLES, "issue", issue_is_open),
        ]
    )


def _explode_roles(
    df: DataFrame,
    system: SourceSystem,
    role_columns: Mapping[str, str],
    work_type: str,
    is_unfinished: Column,
    *passthrough_columns: str,
) -> DataFrame:
    role_structs = (
        record(user_role=F.lit(role), source_user_id=F.expr(f"string({column})"))
        for role, column in role_columns.items()
    )
    return df.select(
        F.lit(system.name).alias("source_system"),
        explode_records(role_structs),
        F.lit(work_type).alias("work_type"),
        F.expr(f"string({work_type}_id) AS work_id"),
        is_unfinished.alias("is_unfinished"),
        *passthrough_columns,
    ).filter("source_user_id IS NOT NULL")
