"""Tests for named queries against hand-calculated results, covering ties, nulls and boundaries."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from cupel.named import named_queries
from tests.builders import at, raw_row, raw_ticket, ticket, user, write_tables
from tests.support import collect_sorted_rows

SLA_MET_FIELDS = {"status": 4, "updated_at": "2025-01-02", "due_by": "2025-01-02"}
SLA_MISSED_FIELDS = {
    "status": 5,
    "updated_at": "2025-01-02T00:00:01",
    "due_by": "2025-01-02",
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: named_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_numbered_tickets(*ticket_fields):
    return [
        ticket(ticket_id, **fields) for ticket_id, fields in enumerate(ticket_fields)
    ]


def test_kpi_cards(run):
    tickets = make_numbered_tickets(
        {"status": 3, "spam": True, "created_at": "2025-06-30T23:59:59"},
        {"status": 9, "created_at": "2025-06-29T23:59:59"},
        SLA_MET_FIELDS | {"created_at": "2025-01-02T00:30"},
        {"status": 4, "created_at": "2025-01-01", "updated_at": "2025-01-01T00:24"},
        {"status": 4, "due_by": "2025-01-02"},
        SLA_MISSED_FIELDS | {"created_at": "2020-01-01"},
    )
    # The mean of -30 and 24 minutes is -0.05 hours, which rounds half away from zero to -0.1.
    assert collect_sorted_rows(run("kpi_cards", raw_tickets=tickets)) == [
        (1, -0.1, 50.0, 1)
    ]


def test_worst_sla_breaks_ties_by_ticket_count_then_lexicographically(run):
    group_fields = [
        SLA_MISSED_FIELDS | {"group_id": group_id} for group_id in (9, 10, 7, 7)
    ]
    group_fields += [
        SLA_MET_FIELDS | {"group_id": group_id} for group_id in (1, 2, 3)
    ] + [{"status": 2, "group_id": 0}]
    tickets = make_numbered_tickets(
        *group_fields,
        SLA_MISSED_FIELDS | {"category": "a"},
        SLA_MISSED_FIELDS | {"category": "B"}
    )
    worst_sla_df = run("worst_sla", raw_tickets=tickets)
    assert collect_sorted_rows(worst_sla_df, "slice_type", "row_no", "slice_value") == [
        ("category", 1, "B"),
        ("category", 2, "a"),
        *(
            ("group", rank, group_id)
            for rank, group_id in enumerate(["7", "10", "9", "1", "2"], 1)
        ),
    ]


def test_sla_trend_excludes_empty_future_and_null_periods(run):
    months = [date(2012 + offset, 1, 1) for offset in range(12)]
    created_dates = [*map(str, months), "2025-06-30", "2025-07-01", "2052-01-01", None]
    trend_df = run(
        "sla_trend",
        raw_tickets=make_numbered_tickets(
            *(SLA_MET_FIELDS | {"created_at": day} for day in created_dates)
        ),
    )
    monthly = collect_sorted_rows(
        trend_df.filter("period_type = 'monthly'"), "period_start"
    )
    assert monthly == [(month,) for month in [*months[1:], date(2025, 6, 1)]]
    weekly = collect_sorted_rows(
        trend_df.filter("period_type = 'weekly'"), "period_start", "total_tickets"
    )
    assert (len(weekly), weekly[-1]) == (10, (date(2025, 6, 30), 2))


def test_volume_trend_includes_partial_and_empty_periods(run):
    timestamps = {"created_at": "2025-06-28", "updated_at": "2025-06-30"}
    tickets = make_numbered_tickets(
        {"status": 4} | timestamps,
        {"status": 5} | timestamps,
        {"created_at": "2025-07-01"},
    )
    assert collect_sorted_rows(run("volume_trend", raw_tickets=tickets)) == [
        ("day", date(2025, 6, 28), 2, 0),
        ("day", date(2025, 6, 29), 0, 0),
        ("day", date(2025, 6, 30), 0, 1),
        ("month", date(2025, 6, 1), 2, 1),
        ("week", date(2025, 6, 23), 2, 0),
        ("week", date(2025, 6, 30), 0, 1),
    ]


def test_weekly_zscore_requires_eight_prior_weeks_with_nonzero_variance(run):
    mondays = [
        date(2025, 6, 30) - timedelta(weeks=weeks_ago) for weeks_ago in range(9, 0, -1)
    ]
    tickets = make_numbered_tickets(
        *({"created_at": str(day)} for day in [*mondays, *[mondays[-1]] * 8])
    )
    weekly_df = run("weekly_key_metrics", raw_tickets=tickets)
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            weekly_df, "week_start", "created_change", "created_zscore"
        )
    ]
    # Seven weekly counts of 1 and one of 9 have a mean of 2 and a sample variance of 8.
    assert actual == [
        (None, None),
        *[(0, None)] * 7,
        (8, None),
        (-9, pytest.approx(-2 / 8**0.5)),
    ]


def test_backlog_snapshots_use_end_of_day_state(run):
    versions = [
        ticket(1, status=2, group_id=5, updated_at="2025-06-27T08:00"),
        ticket(1, status=3, group_id=6, updated_at="2025-06-27T23:59:59"),
        ticket(1, "2025-06-30", status=4, updated_at="2025-06-29"),
        ticket(1, "2025-06-29", status=2, updated_at="2025-06-29"),
        ticket(2, status=2, updated_at="2025-06-30"),
        ticket(2, status=5, updated_at="2025-07-01"),
        ticket(3, status=2),
    ]
    assert collect_sorted_rows(
        run("backlog_snapshots_by_group", raw_tickets=versions)
    ) == [
        (date(2025, 6, 27), 6, 1, 1),
        (date(2025, 6, 28), 6, 1, 1),
        (date(2025, 6, 30), None, 1, 0),
    ]


def test_contacts_use_load_time_initially_and_extraction_time_incrementally(run):
    def make_contact(contact_id, extracted_at, loaded_at, **fields):
        payload = json.dumps({"Id": contact_id, **fields})
        return raw_row(
            extracted_at,
            _airbyte_loaded_at=loaded_at and at(loaded_at),
            _airbyte_data=payload,
        )

    watermark = "2025-05-01T07:00"
    after_watermark = "2025-05-01T07:00:01"
    contacts = [
        make_contact("a", watermark, watermark, Email=" A "),
        make_contact("A", watermark, watermark, Email="old"),
        make_contact("A", after_watermark, None),
        make_contact("missed", watermark, after_watermark),
        make_contact(None, after_watermark, after_watermark),
    ]
    silver_df = run("silver_contacts", raw_contacts=contacts)
    assert collect_sorted_rows(silver_df, "contact_id", "email", "_dbt_loaded_at") == [
        ("A", None, at("2025-06-30T07:00")),
        ("a", " A ", at(watermark)),
    ]


def test_erp_enrichment_uses_record_with_latest_hire_date(run):
    hire_date = date(2020, 1, 1)
    email = " A@Corp.Example"
    erp_rows = [
        {"erp_employee_id": "9", "email": email, "job_title": "Undated"},
        {
            "erp_employee_id": "10",
            "email": email,
            "job_title": "Lesser id",
            "hire_date": hire_date,
        },
        {
            "erp_employee_id": "2",
            "email": email,
            "job_title": " ",
            "hire_date": hire_date,
            "phone": "1",
        },
        {"erp_employee_id": "3", "email": "nobody@corp.example"},
    ]
    users = [user("a", jobTitle="Own", businessPhones=[" "]), user("b", employeeId="7")]
    enriched_df = run("staff_erp_enrichment", raw_users=users, erp_employees=erp_rows)
    assert collect_sorted_rows(enriched_df.drop("email", "department")) == [
        ("a", "2", "Own", "", hire_date, True),
        ("b", "7", None, None, None, False),
    ]


def make_work_tables():
    emails = {
        "1": "a@corp.example",
        "2": " A@CORP.EXAMPLE",
        "3": " ",
        "4": "out@else.example",
    }
    accounts = [
        raw_row(account_id=account_id, email=email)
        for account_id, email in emails.items()
    ]
    return {
        "raw_users": [user("a"), user("idle")],
        "raw_desk_users": accounts,
        "raw_issue_users": accounts[:1],
        "raw_deal_owners": [raw_row(hubspot_owner_id="1", email="a@corp.example")],
        "raw_tickets": make_numbered_tickets(
            {"status": 3, "requester_id": 1, "responder_id": 2},
            {"status": 5, "requester_id": 3, "responder_id": 1},
            {"requester_id": 3, "responder_id": 4},
        ),
        "raw_deals": [
            raw_row(deal_id="x", hubspot_owner_id="1", amount=Decimal("-0.10")),
            raw_row(deal_id="y", hubspot_owner_id="1"),
            raw_row(deal_id="z", hubspot_owner_id="1", amount=Decimal(5)),
            raw_row(deal_id="z", hubspot_owner_id=""),
        ],
        "raw_issues": [raw_row(issue_id="i", assignee="1", reporter="2", creator="1")],
    }


def test_staff_activity_aggregates_across_linked_accounts(run):
    activity_df = run("staff_activity", **make_work_tables()).drop(
        "email", "department", "is_active"
    )
    assert collect_sorted_rows(activity_df) == [
        ("a", 1, 2, 1, 2, Decimal("-0.10"), 1, 0, 1),
        ("idle", *[0] * 8),
    ]


def test_mapping_gaps_report_reason_for_each_unmatched_account(run):
    assert collect_sorted_rows(run("mapping_gaps", **make_work_tables())) == [
        ("freshservice", "agent", "4", "no_staff_match", 1),
        ("freshservice", "requester", "3", "no_email", 2),
        ("hubspot", "owner", "", "unknown_account", 1),
        ("jira", "reporter", "2", "unknown_account", 1),
    ]


def test_reconcile_counts_detects_invalid_ids_and_null_created_dates(run):
    tickets = [
        ticket(1, status=4, created_at="2025-06-30"),
        ticket(2),
        ticket("2"),
        ticket("x"),
    ]
    users = [user("a"), user(" a"), user("guest", userType="Guest")]
    counts_df = run(
        "reconcile_counts", raw_tickets=[*tickets, raw_ticket(None)], raw_users=users
    )
    assert collect_sorted_rows(counts_df) == [
        ("bronze_to_silver", 3, 2, -1, False),
        ("silver_to_daily", 2, 1, -1, False),
        ("silver_to_sla", 1, 1, 0, True),
        ("silver_to_summary", 2, 2, 0, True),
        ("staff_to_xref", 1, 1, 0, True),
        ("users_to_staff", 2, 2, 0, True),
    ]


def test_incremental_drift_reports_extra_changed_and_missing_rows(run):
    tickets = [
        ticket(1, updated_at="2025-04-01"),
        ticket(2, subject="a", updated_at="2025-03-01"),
        ticket(2, "2025-06-01", category="b", updated_at="2025-03-01"),
        ticket(3, "2025-06-01", updated_at="2025-03-31T23:59:59"),
    ]
    users = [user("a"), user("b"), user("b", "2025-06-01", userType="Guest")]
    assert collect_sorted_rows(
        run("incremental_drift", raw_tickets=tickets, raw_users=users)
    ) == [
        ("staff", "b", "extra", []),
        ("ticket", "2", "changed", ["category", "subject"]),
        ("ticket", "3", "missing", []),
    ]


def test_joiners_movers_and_leavers(run):
    april, may, june = (date(2025, month, 1) for month in (4, 5, 6))
    users = [
        user("back"),
        user("back", str(june), jobTitle="New"),
        user("mover", boss="gone"),
    ]
    users += [
        user("mover", str(may), accountEnabled=False),
        user("mover", str(june), userType="Guest"),
    ]
    assert collect_sorted_rows(
        run("staff_joiners_movers_leavers", raw_users=users)
    ) == [
        (may, "back", "left", "back@corp.example", None),
        (may, "mover", "is_active", "true", "false"),
        (may, "mover", "manager_id", "gone", None),
        (june, "back", "joined", None, "back@corp.example"),
        (june, "mover", "left", "mover@corp.example", None),
    ]
