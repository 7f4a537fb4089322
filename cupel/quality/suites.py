"""Data quality rule suites for the warehouse."""

from cupel.desk.marts import SLA_GRAIN
from cupel.desk.terms import PRIORITY_LABELS, STATUS_LABELS
from cupel.functions.casts import UNKNOWN
from cupel.identity.xref import DIRECTORY
from cupel.quality.rules import (
    WARN,
    AcceptedValues,
    InRange,
    NotNull,
    Relationship,
    Suite,
    Unique,
    downgrade_to_warnings,
)

STAFF_RULES: Suite = {
    "bronze_users": [NotNull("user_id"), NotNull("user_principal_name")],
    "staff": [
        Unique("staff_id"),
        NotNull("staff_id"),
        Unique("ms_graph_id"),
        NotNull("ms_graph_id"),
        Unique("email"),
        NotNull("email"),
        NotNull("display_name"),
        NotNull("is_active"),
        NotNull("_source_updated_at"),
        NotNull("_loaded_at"),
        NotNull("_updated_at"),
    ],
    "xref": [
        Unique("surrogate_key"),
        NotNull("surrogate_key"),
        NotNull("staff_id"),
        Relationship("staff_id", parent="staff", key="staff_id"),
        NotNull("source_system"),
        AcceptedValues("source_system", (DIRECTORY,), severity=WARN),
        NotNull("source_user_id"),
    ],
}

# Rules whose failures an agent can fix by correcting the ticket in the service desk.
FIXABLE_TICKET_RULES = [
    NotNull("subject"),
    NotNull("status_code"),
    AcceptedValues("status_code", tuple(STATUS_LABELS)),
    NotNull("priority_code"),
    AcceptedValues("priority_code", tuple(PRIORITY_LABELS)),
    NotNull("created_at"),
    NotNull("updated_at"),
    NotNull("is_escalated"),
    NotNull("is_spam"),
]

TICKET_RULES: Suite = {
    "bronze_tickets": [Unique("ticket_id"), NotNull("ticket_id")],
    "silver_tickets": [
        Unique("ticket_id"),
        NotNull("ticket_id"),
        *FIXABLE_TICKET_RULES,
        NotNull("status_label"),
        AcceptedValues("status_label", (*STATUS_LABELS.values(), UNKNOWN)),
        NotNull("priority_label"),
        AcceptedValues("priority_label", (*PRIORITY_LABELS.values(), UNKNOWN)),
        NotNull("_silver_loaded_at"),
    ],
}

# Gold is stricter than silver: a code without a label should not reach a dashboard unnoticed.
GOLD_RULES: Suite = {
    "ticket_summary": [
        Unique("ticket_id"),
        NotNull("ticket_id"),
        NotNull("status_label"),
        AcceptedValues("status_label", tuple(STATUS_LABELS.values())),
        NotNull("priority_label"),
        AcceptedValues("priority_label", tuple(PRIORITY_LABELS.values())),
        NotNull("created_at"),
        NotNull("created_date"),
        NotNull("_gold_built_at"),
    ],
    "daily_metrics": [
        Unique("metric_date"),
        NotNull("metric_date"),
        NotNull("tickets_created"),
        InRange("tickets_created", low=0),
        NotNull("_gold_built_at"),
    ],
    "sla_performance": [
        Unique("grain", together=SLA_GRAIN),
        AcceptedValues("period_type", ("weekly", "monthly")),
        InRange("resolution_sla_pct", 0, 100),
        NotNull("_gold_built_at"),
    ],
}

# Quality gates for the ticket build. Bronze keeps every ticket version, so its rules only warn.
TICKET_GATES = downgrade_to_warnings({**TICKET_RULES, **GOLD_RULES}, "bronze_tickets")

# Declared maximum lengths of the staff columns, in characters.
STAFF_MAX_LENGTHS = {
    "ms_graph_id": 255,
    "erp_employee_id": 100,
    "email": 320,
    "first_name": 150,
    "last_name": 150,
    "display_name": 300,
    "job_title": 255,
    "department": 255,
    "phone": 50,
}
