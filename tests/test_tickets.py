"""Tests for ticket loads and metrics, with hand-calculated expected values."""

from datetime import date
from unittest.mock import patch

import pytest

from cupel import catalog
from cupel.bronze.cursor import build_ticket_index
from cupel.desk import history, loads, marts
from cupel.desk.tickets import get_latest_tickets, ticket_versions
from cupel.quality.rules import QualityError
from tests.builders import at, create_input_df, raw_ticket, ticket
from tests.stops import stopped_at
from tests.support import assert_same_rows, collect_by_key, collect_sorted_rows

NOW = at("2025-01-08T07:00")


def silver(spark, *rows):
    return get_latest_tickets(create_input_df(spark, "raw_tickets", list(rows)))


def build_ticket_versions(spark, *rows):
    return ticket_versions(create_input_df(spark, "raw_tickets", list(rows)))


def test_invalid_payloads_are_quarantined_once(spark, warehouse):
    # Synthetic payloads, deliberately malformed.
    invalid_rows = [raw_ticket(None), raw_ticket('{"id": 2'), ticket("INC-3")]
    raw_df = create_input_df(spark, "raw_tickets", [ticket(1), *invalid_rows])
    for _ in range(2):
        loads.load_tickets(warehouse, raw_df, NOW)
    assert collect_sorted_rows(warehouse[catalog.TICKETS].read(), "ticket_id") == [(1,)]
    skipped_df = warehouse[catalog.SKIPPED_TICKETS].read()
    assert_same_rows(skipped_df, create_input_df(spark, "raw_tickets", invalid_rows))


def test_load_from_bronze_includes_late_rows_without_reprocessing(spark, warehouse):
    bronze_table = warehouse[catalog.RAW_TICKETS]
    tickets_table = warehouse[catalog.TICKETS]
    bronze_table.append(
        create_input_df(
            spark, "raw_tickets", [ticket(1, status=4), ticket(2, status=2)]
        )
    )
    loads.load_tickets_from_bronze(warehouse, NOW)
    late_rows = [
        ticket(1, "2025-01-01", status=2),
        ticket(3, "2025-01-01", status=3),
        raw_ticket(None),
    ]
    bronze_table.append(create_input_df(spark, "raw_tickets", late_rows))
    with stopped_at(catalog.SKIPPED_TICKETS):
        loads.load_tickets_from_bronze(warehouse, NOW)
    loads.load_tickets_from_bronze(warehouse, NOW)
    writes_before = tickets_table.live_writes()
    loads.load_tickets_from_bronze(warehouse, NOW)

    assert collect_by_key(tickets_table.read(), "ticket_id", "status_code") == {
        1: 4,
        2: 2,
        3: 3,
    }
    assert warehouse[catalog.SKIPPED_TICKETS].read().count() == 1
    assert tickets_table.live_writes() == writes_before


def test_merge_recent_tickets_reprocesses_watermark_day(spark, warehouse):
    table = warehouse[catalog.TICKETS]
    initial_rows = [ticket(1, updated_at="2025-01-05T12:00:00Z")]
    new_rows = [
        ticket(2, updated_at="2025-01-05T08:00:00Z"),
        ticket(3, updated_at="2025-01-04"),
    ]
    for rows in (initial_rows, initial_rows + new_rows, initial_rows + new_rows):
        loads.merge_recent_tickets(
            table, create_input_df(spark, "raw_tickets", rows), NOW
        )
    assert collect_sorted_rows(table.read(), "ticket_id") == [(1,), (2,)]


def test_index_prunes_old_payloads_without_losing_recent_updates(spark, warehouse):
    table = warehouse[catalog.TICKETS]
    initial_rows = [
        ticket(1, "2025-01-05T13:00", updated_at="2025-01-05T12:00:00Z"),
        ticket(2, "2025-01-04", updated_at="2025-01-04"),
    ]
    new_rows = [
        ticket(3, "2025-01-02", updated_at="2025-01-05T00:00:00Z"),
        ticket(4, updated_at="2025-01-06") | {"_airbyte_emitted_at": None},
        ticket(5, "2025-01-02", updated_at="2025-01-06") | {"_airbyte_ab_id": None},
        ticket(6, "2025-01-07", updated_at="2025-01-04"),
        ticket(7, "2025-01-02", updated_at="never"),
    ]
    loads.merge_recent_tickets(
        table, create_input_df(spark, "raw_tickets", initial_rows), NOW
    )
    raw_df = create_input_df(spark, "raw_tickets", initial_rows + new_rows)
    with patch.object(
        loads, "updated_since", wraps=loads.updated_since
    ) as updated_since_spy:
        loads.merge_recent_tickets(table, raw_df, NOW, index=build_ticket_index(raw_df))
    parsed_df = ticket_versions(updated_since_spy.call_args.args[0], [])
    assert collect_sorted_rows(parsed_df, "ticket_id") == [(1,), (3,), (4,), (5,), (6,)]
    assert collect_sorted_rows(table.read(), "ticket_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_backlog_in_daily_metrics_and_backlog_history(spark):
    tickets_df = silver(
        spark,
        ticket(
            1, status=4, created_at="2025-01-05T06:00", updated_at="2025-01-07T06:03"
        ),
        ticket(2, status=3, created_at="2025-01-07", updated_at="2025-01-01"),
    )
    daily_df = marts.daily_metrics(tickets_df, NOW)
    assert collect_sorted_rows(
        daily_df, "metric_date", "open_ticket_backlog", "avg_hours_to_resolution"
    ) == [
        (date(2025, 1, 5), 0, None),
        (date(2025, 1, 6), 0, None),
        (date(2025, 1, 7), 1, 48.1),
        (date(2025, 1, 8), 1, None),
    ]
    assert [
        row[1]
        for row in collect_sorted_rows(marts.build_backlog_history(tickets_df, NOW))
    ] == [1, 1, 1, 1]
    with pytest.raises(QualityError, match="lacks 1"):
        loads.require_every_day(daily_df.filter("metric_date != '2025-01-06'"))


def test_sla_performance_with_null_group_and_category(spark):
    sunday_fields = {"status": 5, "created_at": "2025-01-05", "due_by": "2025-01-06"}
    update_times = ["2025-01-06"] * 23 + ["2025-01-06T00:00:01"] * 56 + [None]
    tickets_df = silver(
        spark,
        *(
            ticket(n, updated_at=ts, **sunday_fields)
            for n, ts in enumerate(update_times)
        ),
    )
    assert collect_sorted_rows(
        marts.sla_performance(tickets_df, NOW), *marts.SLA_GRAIN, "resolution_sla_pct"
    ) == [
        (date(2024, 12, 30), "weekly", None, None, 28.8),
        (date(2025, 1, 1), "monthly", None, None, 28.8),
    ]


def test_sla_is_breached_only_strictly_after_deadline(spark):
    deadlines = {1: "2025-01-08T06:59:59", 2: "2025-01-08T07:00:00", 3: None}
    tickets_df = silver(
        spark, *(ticket(n, status=2, due_by=due) for n, due in deadlines.items())
    )
    breached = collect_by_key(
        marts.ticket_summary(tickets_df, NOW), "ticket_id", "is_resolution_sla_breached"
    )
    assert breached == {1: True, 2: False, 3: False}


def test_status_intervals_flag_reopened_ticket(spark):
    status_by_time = {"01T00:00": 2, "01T00:30": 2, "02T00:00": 4, "02T06:00": 3}
    rows = [
        ticket(1, status=code, updated_at=f"2025-01-{time}")
        for time, code in status_by_time.items()
    ]
    intervals_df = history.build_status_intervals(
        build_ticket_versions(spark, *reversed(rows))
    )
    assert collect_sorted_rows(
        intervals_df, "span_no", "status_label", "hours_in_status", "is_reopen"
    ) == [
        (1, "Open", 24.0, False),
        (2, "Resolved", 6.0, False),
        (3, "Pending", None, True),
    ]


def test_first_response_is_estimated_from_first_assignment_or_status_change(spark):
    base_fields = {
        "priority": 1,
        "status": 2,
        "created_at": "2025-01-01",
        "fr_due_by": "2025-01-01T04:00",
    }
    versions_df = build_ticket_versions(
        spark,
        ticket(1, **base_fields, updated_at="2025-01-01T01:00"),
        ticket(1, **base_fields, updated_at="2025-01-01T03:00", responder_id=9),
        ticket(1, **base_fields, updated_at="2025-01-02", responder_id=9),
        ticket(2, **base_fields | {"status": 4}, updated_at="2025-01-01T06:00"),
        ticket(3, **base_fields, updated_at="2025-01-01"),
    )
    expected = [(label, 3, 1, 3.0, 100.0, 1, 6.0) for label in ("All", "Low")]
    assert (
        collect_sorted_rows(history.estimate_first_response_times(versions_df))
        == expected
    )
