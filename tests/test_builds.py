"""Tests for the daily build, quality-gated builds, warehouse reports and the CLI."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cupel import catalog, cli
from cupel.desk import queries as desk
from cupel.named import named_queries
from cupel.plans.daily import TABLES, DailyBuild, run_daily_build
from cupel.plans.gated import run_gated_staff_build
from cupel.plans.queries import (
    daily_build_next_day,
    staff_build_gated,
    ticket_build_gated,
)
from cupel.plans.reports import REPORTS, refresh_reports
from cupel.plans.steps import read_run_log
from cupel.run_times import AS_OF
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    append_input_file,
    create_input_df,
    raw_row,
    page,
    ticket,
    user,
    write_tables,
)
from tests.stops import stopped_at
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_reference_sql,
    collect_sorted_rows,
)


def corrupt_column(parquet_bytes: bytes, column: str) -> bytes:
    """Return a copy of a Parquet file with one column's pages zeroed out."""
    metadata = pq.read_metadata(pa.BufferReader(parquet_bytes))
    corrupted = bytearray(parquet_bytes)
    for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
        chunk = row_group.column(metadata.schema.names.index(column))
        start = chunk.dictionary_page_offset or chunk.data_page_offset
        corrupted[start : start + chunk.total_compressed_size] = bytes(
            chunk.total_compressed_size
        )
    return bytes(corrupted)


def test_failed_build_resumes_and_matches_reference_sql(spark, tmp_path, warehouse):
    tables = generate_edge_case_tables(seed=3)
    data_dir = write_tables(tmp_path / "input", **tables)
    with stopped_at(catalog.XREF):
        run_daily_build(spark, data_dir, warehouse.root, AS_OF)
    step_statuses = collect_by_key(read_run_log(warehouse), "step", "status")
    downstream_steps = (
        "silver_deals silver_issues sales_deals support_tickets staff_quality_report"
    )
    incomplete_steps = {
        step: status for step, status in step_statuses.items() if status != "succeeded"
    }
    skipped_steps = dict.fromkeys(downstream_steps.split(), "skipped")
    assert incomplete_steps == {"xref_all_systems": "failed", **skipped_steps}
    committed_writes = {
        table: warehouse[table].live_writes()
        for table in TABLES
        if warehouse[table].exists()
    }
    assert not incomplete_steps.keys() & {table.name for table in committed_writes}

    counts = collect_sorted_rows(
        run_daily_build(spark, data_dir, warehouse.root, AS_OF)
    )
    assert (
        collect_sorted_rows(run_daily_build(spark, data_dir, warehouse.root, AS_OF))
        == counts
    )
    assert {
        table: warehouse[table].live_writes() for table in committed_writes
    } == committed_writes
    assert counts == sorted(
        (table.name, table.layer, warehouse[table].read().count()) for table in TABLES
    )
    quality_reports = (
        catalog.STAFF_QUALITY,
        catalog.TICKET_QUALITY,
        catalog.GOLD_QUALITY,
    )
    assert [warehouse[report].read().count() for report in quality_reports] == [
        20,
        18,
        18,
    ]

    sync_queries = {
        catalog.RAW_USERS: "sync_directory_users",
        catalog.RAW_GROUPS: "sync_directory_groups",
        catalog.RAW_TICKETS: "sync_tickets_incremental",
    }
    for table, sync_query in sync_queries.items():
        bronze_rows = warehouse[table].read().toArrow().to_pylist()
        synced_rows = run_reference_sql(data_dir, sync_query)
        assert len(bronze_rows) == len(tables.get(table.name, [])) + len(synced_rows)
        tables[table.name] = bronze_rows

    bronze_dir = write_tables(tmp_path / "bronze", **tables)
    for table in set(TABLES) - {*sync_queries, catalog.CONTACTS}:
        actual_df = warehouse[table].read()
        expected = run_reference_sql(bronze_dir, table.name)
        common_columns = [
            name for name in expected.column_names if name in actual_df.columns
        ]
        assert_same_rows(
            actual_df.select(*common_columns), expected.select(common_columns)
        )
    contact_ids = (
        run_reference_sql(bronze_dir, "contact_versions")
        .group_by("contact_id")
        .aggregate([])
    )
    assert_same_rows(
        warehouse[catalog.CONTACTS].read().select("contact_id"), contact_ids
    )

    for name, report in refresh_reports(warehouse, AS_OF).items():
        assert_same_rows(report, run_reference_sql(bronze_dir, name))
    for name in (
        "source_freshness",
        "payload_keys",
        "yesterday_metrics",
        "sla_report_extent",
    ):
        assert_same_rows(
            named_queries()[name](spark, warehouse.root),
            run_reference_sql(bronze_dir, name),
        )


def test_next_day_build_merges_new_records_incrementally(spark, tmp_path, warehouse):
    email = "desk@corp.example"
    data_dir = write_tables(
        tmp_path / "input",
        raw_users=[user("leaver", mail=email)],
        raw_desk_users=[raw_row(account_id="9", email=email)],
        raw_tickets=[ticket(1, status=2, requester_id=9, updated_at="2025-04-01")],
        ticket_pages=[page(1, {"tickets": []}, "2025-07-06")],
        raw_contacts=[raw_row(_airbyte_data='{"Id": "old"}')],
        raw_deals=[raw_row(deal_id="same"), raw_row(deal_id="won")],
        raw_issues=[raw_row(issue_id="same")],
    )
    run_daily_build(spark, data_dir, warehouse.root, at("2025-07-06T07:00"))
    # Deliberately corrupt the old payloads so that any step that rereads them fails.
    original_files = {
        file: file.read_bytes()
        for table in ("raw_tickets", "raw_contacts")
        for file in Path(warehouse.path("bronze", table)).rglob("*.parquet")
    }
    for file, content in original_files.items():
        file.with_name(f".{file.name}.crc").unlink()
        file.write_bytes(corrupt_column(content, "_airbyte_data"))

    successor = {"id": "successor", "userType": "Member", "userPrincipalName": email}
    users_response = {
        "value": [successor | {"displayName": name} for name in ("Earlier", "Later")]
    }
    append_input_file(
        data_dir, "directory_pages", [page(1, users_response, stream_name="users")]
    )
    for page_id, status in ((10, 5), (9, 4)):
        update = {
            "id": 1,
            "status": status,
            "requester_id": 9,
            "updated_at": "2025-07-06",
        }
        append_input_file(
            data_dir, "ticket_pages", [page(page_id, {"tickets": [update]})]
        )
    append_input_file(data_dir, "raw_users", [user("landed_late", "2025-01-01")])
    append_input_file(
        data_dir, "raw_contacts", [raw_row(_airbyte_data='{"Id": "new"}')]
    )
    append_input_file(
        data_dir,
        "raw_deals",
        [raw_row("2025-07-07", deal_id="won", stage="closed_won")],
    )
    counts_df = run_daily_build(spark, data_dir, warehouse.root, at("2025-07-07T07:00"))
    for file, content in original_files.items():
        file.write_bytes(content)

    assert collect_sorted_rows(warehouse[catalog.CONTACTS].read(), "contact_id") == [
        ("new",),
        ("old",),
    ]
    for table, changed_keys in (
        (warehouse[catalog.DEALS], [("won",)]),
        (warehouse[catalog.ISSUES], []),
    ):
        assert (
            collect_sorted_rows(
                table.read_writes(table.live_writes()[-1:]), *table.keys
            )
            == changed_keys
        )

    row_counts = collect_by_key(counts_df, "table_name", "row_count")
    assert (
        row_counts["raw_users"],
        row_counts["staff_golden_record"],
        row_counts["raw_tickets"],
    ) == (4, 3, 3)
    ticket_rows = collect_sorted_rows(
        warehouse[catalog.SUPPORT_TICKETS].read(), "status_label", "requester_name"
    )
    assert ticket_rows == [("Closed", "Later")]

    report = desk.status_priority_counts(spark, warehouse.root)
    assert collect_sorted_rows(report, "status_label", "cnt") == [("Closed", 1)]
    assert all("/silver/" in path for path in report.inputFiles())
    assert desk.ticket_status_history(spark, warehouse.root).count() == 2

    def get_input_tables(query):
        paths = query(spark, warehouse.root).inputFiles()
        return {
            tuple(path.split("/")[-4:-2]) for path in paths if "/warehouse/" in path
        }

    account_tables = {
        "raw_users",
        "raw_desk_users",
        "raw_deal_owners",
        "raw_issue_users",
        "desk_groups",
    }
    for report in REPORTS:
        assert {
            name for layer, name in get_input_tables(report) if layer == "bronze"
        } <= account_tables
    assert get_input_tables(desk.yesterday_metrics) == {("gold", "daily_metrics")}
    data_dictionary_df = named_queries()["bronze_column_dictionary"](
        spark, warehouse.root
    )
    assert data_dictionary_df.select("table_name").distinct().count() == 9


def test_initial_cursor_does_not_reread_old_payloads(tmp_path, warehouse):
    api_tickets = [
        {"id": 2, "updated_at": "2025-03-31"},
        {"id": 3, "updated_at": "2025-04-02"},
    ]
    data_dir = write_tables(
        tmp_path / "input",
        raw_tickets=[ticket(1, updated_at="2025-04-01")],
        ticket_pages=[page(1, {"tickets": api_tickets})],
    )
    DailyBuild(warehouse, data_dir, at("2025-05-01"), back_dated=True).raw_tickets()
    # Deliberately corrupt the old payloads so that any step that reads them fails.
    for file in Path(warehouse.path("bronze", "raw_tickets")).rglob("*.parquet"):
        file.with_name(f".{file.name}.crc").unlink()
        file.write_bytes(corrupt_column(file.read_bytes(), "_airbyte_data"))
    DailyBuild(warehouse, data_dir, at("2025-07-28")).raw_tickets()
    synced_df = warehouse[catalog.RAW_TICKETS].read().filter("page_id = 1")
    assert collect_sorted_rows(synced_df, "element_index") == [(1,)]


def test_backfills_updated_at_for_existing_ticket_ids(spark, tmp_path, warehouse):
    bronze_table = warehouse[catalog.RAW_TICKETS]
    ids_table = warehouse[catalog.LANDED_TICKET_IDS]
    bronze_table.append(
        create_input_df(spark, "raw_tickets", [ticket(1, updated_at="2025-03-01")])
    )
    unprocessed_df, label = bronze_table.unseen_by(ids_table)
    ids_table.append(
        unprocessed_df.selectExpr("_airbyte_ab_id", "'1' AS ticket_id"), label
    )
    DailyBuild(warehouse, str(tmp_path), AS_OF).landed_ticket_ids()
    assert collect_sorted_rows(ids_table.read(), "ticket_id", "updated_at") == [
        ("1", at("2025-03-01"))
    ]


def test_retains_former_staff_and_retains_and_reports_stale_mappings(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "input",
        raw_users=[
            user("a"),
            user("b"),
            user("heir", "2025-06-01", mail="b@corp.example"),
        ],
        raw_desk_users=[
            raw_row(account_id="9", email="a@corp.example"),
            raw_row("2025-06-01", account_id="9", email="outsider@else.example"),
        ],
        raw_deal_owners=[raw_row(hubspot_owner_id="1", email="b@corp.example")],
        raw_deals=[raw_row(deal_id="old", hubspot_owner_id="1")],
        raw_tickets=[
            ticket(1, requester_id=9, updated_at="2025-04-01"),
            ticket(2, "2025-06-01", updated_at="2025-03-31"),
            ticket(3, "2025-06-01", updated_at="2025-04-01"),
        ],
    )
    assert collect_sorted_rows(
        daily_build_next_day(spark, data_dir, warehouse.root)
    ) == [
        *(("dim_staff", user_id, 1) for user_id in ("a", "b", "heir")),
        ("raw_tickets", None, 3),
        ("raw_users", None, 3),
        ("sales_deals", "b@corp.example", 1),
        ("silver_deals", "heir", 1),
        ("silver_tickets", None, 2),
        *(("staff_golden_record", user_id, 1) for user_id in ("a", "b", "heir")),
        ("support_tickets", None, 1),
        ("support_tickets", "a@corp.example", 1),
        ("ticket_summary", None, 2),
        ("xref_all_systems", "a", 2),
        ("xref_all_systems", "b", 1),
        ("xref_all_systems", "heir", 2),
    ]
    stale_mappings_df = warehouse[catalog.STALE_MAPPINGS].read()
    assert collect_sorted_rows(stale_mappings_df, "source_user_id", "ms_graph_id") == [
        ("9", "a")
    ]


def test_silver_quality_errors_leave_gold_unchanged(spark, tmp_path, warehouse):
    fields = {
        "subject": "x",
        "status": 2,
        "priority": 1,
        "is_escalated": False,
        "spam": False,
    }
    fields |= {"created_at": "2025-04-30", "updated_at": "2025-04-30"}
    tickets = [
        ticket(1, **fields),
        ticket(1, **fields | {"priority": 9}),
        ticket(2, "2025-06-01", **fields),
    ]
    results_df = ticket_build_gated(
        spark, write_tables(tmp_path, raw_tickets=tickets), warehouse.root
    )
    assert collect_sorted_rows(results_df) == [
        (1, "bronze_tickets", "warn", 1, 2),
        (1, "daily_metrics", "pass", 0, 2),
        (1, "silver_tickets", "warn", 1, 1),
        (1, "sla_performance", "pass", 0, 0),
        (1, "ticket_summary", "error", 1, 1),
        (2, "bronze_tickets", "warn", 1, 3),
        (2, "daily_metrics", "skipped", None, 2),
        (2, "silver_tickets", "error", 1, 2),
        (2, "sla_performance", "skipped", None, 0),
        (2, "ticket_summary", "skipped", None, 1),
    ]
    assert warehouse[catalog.TICKET_GATE_RESULTS].read().count() == 36 + 18


def test_quality_gate_failure_on_second_run_skips_downstream_steps(
    spark, tmp_path, warehouse
):
    users = [
        user("a"),
        user("b", "2025-06-01", mail="a@corp.example", displayName=None),
    ]
    results_df = staff_build_gated(
        spark, write_tables(tmp_path, raw_users=users), warehouse.root
    )
    assert collect_sorted_rows(results_df) == [
        (1, "bronze_users", "pass", 0, 1),
        (1, "staff", "pass", 0, 1),
        (1, "xref", "pass", 0, 1),
        (2, "bronze_users", "pass", 0, 2),
        (2, "staff", "error", 2, 2),
        (2, "xref", "skipped", None, 1),
    ]
    assert warehouse[catalog.STAFF_GATE_RESULTS].read().count() == 20 + 13


def test_bronze_quality_error_skips_all_downstream_steps(spark, warehouse):
    raw_users_df = create_input_df(
        spark, "raw_users", [user("a"), user("b", userPrincipalName=None)]
    )
    assert run_gated_staff_build(warehouse, raw_users_df, AS_OF) == [
        ("bronze_users", "error", 1, 0, 2),
        ("staff", "skipped", None, None, 0),
        ("xref", "skipped", None, None, 0),
    ]


def test_command_line(spark, tmp_path, warehouse, capsys):
    data_dir = write_tables(
        tmp_path / "input", raw_users=[user("a")], raw_tickets=[ticket(1)]
    )
    warehouse_args = ["--warehouse", warehouse.root]
    input_args = ["--input", data_dir]

    def run_cli(*args):
        assert cli.main(args, spark) == 0
        return capsys.readouterr().out

    run_time_args = ["--run-time", "2025-06-30T09:00+02:00"]
    assert "xref: pass, 1 rows" in run_cli(
        "staff-build", *input_args, *warehouse_args, *run_time_args
    )
    assert "07:00:00" in run_cli(
        "sql", "SELECT _loaded_at FROM staff_golden_record", *warehouse_args
    )
    assert "a@corp.example" in run_cli(
        "query", "staff_golden_record", *input_args, *warehouse_args
    )
    assert "/staff_golden_record/00000001-" in run_cli("superseded", *warehouse_args)
    run_cli("stream", "sync_volume", *input_args, *warehouse_args)
    run_cli(
        "sql",
        "FROM live_sync_volume",
        *warehouse_args,
        "--csv",
        str(tmp_path / "export"),
    )
    (csv_file,) = (tmp_path / "export").rglob("*.csv")
    assert csv_file.read_text().splitlines()[1] == "2025-04-01,1,0,1"
    export_output = run_cli(
        "export", *input_args, "--output", str(tmp_path / "all"), "--prefix", "raw_t"
    )
    assert export_output == "Exported raw_tickets\n"
    assert (
        cli.main(["ticket-build", *input_args, *warehouse_args, *run_time_args], spark)
        == 1
    )
    with pytest.raises(SystemExit, match="no use for warehouse_dir"):
        cli.main(["query", "top_categories", *input_args, *warehouse_args], spark)
