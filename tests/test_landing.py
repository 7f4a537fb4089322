"""Tests for API page ingestion: accepted records, rejected records and idempotency."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest

from cupel import catalog
from cupel.bronze import cursor, landing, listings, queries
from cupel.bronze.sources import load_source
from cupel.bronze.views import user_view, get_ticket_versions
from cupel.identity.staff import with_manager_id
from cupel.sources.raw import read_raw
from cupel.sources.versions import APPEND
from tests.builders import (
    at,
    append_input_file,
    create_input_df,
    raw_row,
    page,
    raw_ticket,
    ticket,
    user,
)
from tests.stops import stopped_at
from tests.support import collect_by_key, collect_sorted_rows


def make_members_payload(*ids):
    return {"value": [{"id": user_id, "userType": "Member"} for user_id in ids]}


def make_user_page(page_id, body, synced_at="2025-07-07", **columns):
    return page(page_id, body, synced_at, stream_name="users", **columns)


def make_ticket_updates_payload(*timestamps):
    return {"tickets": [{"updated_at": ts} for ts in timestamps]}


def test_rejects_invalid_records_and_ingests_members_with_raw_schema(spark, warehouse):
    # Synthetic pages; the second simulates a gateway error page.
    body = {"value": [None, {"userType": "Member"}, {"id": "g", "userType": "Guest"}]}
    body["value"] += make_members_payload("a")["value"]
    pages = [
        make_user_page(1, body),
        make_user_page(2, "<html>"),
        make_user_page(3, make_members_payload()),
    ]
    landing.land_users(warehouse, create_input_df(spark, "directory_pages", pages * 2))

    bronze_df = warehouse[catalog.RAW_USERS].read()
    assert collect_sorted_rows(bronze_df, "page_id", "element_index", "id") == [
        (1, 3, "a")
    ]
    assert set(create_input_df(spark, "raw_users", []).dtypes) <= set(bronze_df.dtypes)
    rejects_df = warehouse[catalog.rejects_table("users")].read()
    assert collect_sorted_rows(
        rejects_df, "page_id", "element_index", "reason", "text"
    ) == [
        (1, 0, "not_an_object", None),
        (1, 1, "no_id", '{"userType":"Member"}'),
        (2, None, "bad_page", "<html>"),
    ]
    assert collect_sorted_rows(
        warehouse[catalog.ingested_pages_table("users")].read(), "page_id"
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    "table",
    [
        catalog.RAW_USERS,
        catalog.rejects_table("users"),
        catalog.ingested_pages_table("users"),
    ],
    ids=lambda table: table.name,
)
def test_interrupted_ingestion_recovers_when_retry_includes_new_pages(
    spark, warehouse, table
):
    initial_pages = [
        make_user_page(1, make_members_payload("a")),
        make_user_page(2, None),
    ]
    with stopped_at(table):
        landing.land_users(
            warehouse, create_input_df(spark, "directory_pages", initial_pages)
        )
    retry_df = create_input_df(
        spark,
        "directory_pages",
        [*initial_pages, make_user_page(3, make_members_payload("b"))],
    )
    landing.land_users(warehouse, retry_df)
    writes = warehouse[catalog.RAW_USERS].live_writes()
    landing.land_users(warehouse, retry_df)

    assert collect_sorted_rows(warehouse[catalog.RAW_USERS].read(), "id") == [
        ("a",),
        ("b",),
    ]
    assert warehouse[catalog.rejects_table("users")].read().count() == 1
    assert warehouse[catalog.RAW_USERS].live_writes() == writes


def test_interrupted_batch_can_be_replayed_after_another_batch(spark, warehouse):
    first_df, second_df = (
        create_input_df(
            spark, "directory_pages", [make_user_page(n, make_members_payload("a"))]
        )
        for n in (1, 2)
    )
    with stopped_at(catalog.ingested_pages_table("users")):
        landing.land_users(warehouse, first_df)
    landing.land_users(warehouse, second_df)
    landing.land_users(warehouse, first_df)
    assert collect_sorted_rows(warehouse[catalog.RAW_USERS].read(), "page_id") == [
        (1,),
        (2,),
    ]


def test_ticket_ingestion_preserves_numeric_precision(spark, warehouse):
    payloads = [
        '{"cost":12345678901234567.89}',
        '{"rate":0.10000000000000000001}',
        '{"n":1.5}',
    ]
    pages = [
        page(n, f'{{"tickets": [null, {payload}]}}')
        for n, payload in enumerate(payloads)
    ]
    landing.land_tickets(warehouse, create_input_df(spark, "ticket_pages", pages))
    stored = collect_by_key(
        warehouse[catalog.RAW_TICKETS].read(), "page_id", "_airbyte_data"
    )
    assert stored == dict(enumerate(payloads))


def test_ticket_payload_is_unaffected_by_other_page_elements(spark, warehouse):
    tickets = [
        '{"id":1,"id":2}',
        '{"huge":1e400,"tiny":1e-400}',
        '{"long":0.1234567890123456789012345678901234567890123}',
        '{"rate":[0.12345678901234567891],"note":"{1.50}","at":"12:00","nested":{"to":"true"}}',
        '{"log":"' + '\\"1.5, ' * 50_000 + '","n":' + "9" * 2000 + "}",
    ]
    strings = [r'"{\"id\":7}"', r'"\u007b}"']
    pages = [
        page(1, f'{{"total": 8, "tickets": [{", ".join(tickets + strings)}, 1.50]}}')
    ]
    landing.land_tickets(warehouse, create_input_df(spark, "ticket_pages", pages))
    stored = collect_by_key(
        warehouse[catalog.RAW_TICKETS].read(), "element_index", "_airbyte_data"
    )
    assert stored == dict(enumerate(tickets))
    rejects = collect_by_key(
        warehouse[catalog.rejects_table("tickets")].read(), "element_index", "text"
    )
    assert rejects == {5: strings[0], 6: '"{}"', 7: "1.50"}


def test_type_mismatch_nulls_only_the_affected_field_or_element(spark, warehouse):
    users = make_members_payload("a", "b")
    users["value"][0] |= {
        "manager": '{"id":"m"}',
        "identities": [1, {"issuer": "x"}, "{}"],
    }
    users["value"][1] |= {
        "manager": {"id": "m"},
        "identities": "none",
        "businessPhones": ["1", 2.5],
    }
    group = {
        "id": "g",
        "serviceProvisioningErrors": [
            "boom",
            {"isResolved": "yes", "errorDetail": "12"},
        ],
        "onPremisesProvisioningErrors": [
            "boom",
            "true",
            True,
            None,
            {"a": "1"},
            "",
            '["]',
        ],
    }
    pages = [
        make_user_page(1, users),
        page(2, {"value": [group]}, stream_name="groups"),
    ]
    for ingest in (landing.land_users, landing.land_groups):
        ingest(warehouse, create_input_df(spark, "directory_pages", pages))

    stored_df = with_manager_id(warehouse[catalog.RAW_USERS].read())
    assert collect_sorted_rows(
        stored_df, "id", "manager_id", "identities", "businessPhones"
    ) == [
        ("a", None, [None, (None, "x", None), None], None),
        ("b", "m", None, ["1", "2.5"]),
    ]
    expected_json = ['"boom"', '"true"', "true", None, '{"a":"1"}', '""', '"[\\"]"']
    errors = collect_sorted_rows(warehouse[catalog.RAW_GROUPS].read(), *group)
    assert errors == [("g", [None, (None, None, None, None, "12")], expected_json)]


@pytest.mark.parametrize("arrivals", [[[1], [2, 3]], [[2], [3], [1]], [[3], [2], [1]]])
def test_sync_pages_can_arrive_across_multiple_runs(spark, warehouse, arrivals):
    history_df = create_input_df(
        spark, "raw_tickets", [ticket(1, updated_at="2025-07-01")]
    )
    pages = {
        1: page(1, make_ticket_updates_payload("2025-07-06")),
        2: page(2, make_ticket_updates_payload("2025-07-05", "2025-07-01")),
        3: page(3, make_ticket_updates_payload("2025-07-12"), "2025-07-14"),
    }
    for page_ids in arrivals:
        batch_df = create_input_df(
            spark, "ticket_pages", [pages[page_id] for page_id in page_ids]
        )
        cursor.append_incremental_tickets(warehouse, batch_df, history_df)
    stored = collect_sorted_rows(
        warehouse[catalog.RAW_TICKETS].read(), "page_id", "element_index"
    )
    assert stored == [(1, 0), (2, 0), (3, 0)]
    cursors = collect_sorted_rows(
        warehouse[catalog.TICKET_CURSOR].read(), "cursor_before", "cursor_after"
    )
    assert cursors == [
        (at("2025-07-01"), at("2025-07-06")),
        (at("2025-07-06"), at("2025-07-12")),
    ]


def test_rows_from_backdated_load_are_not_reprocessed(spark, tmp_path, warehouse):
    table = warehouse[catalog.bronze("raw_deals")]

    def load_until(cutoff):
        with patch.object(table, "insert_new", wraps=table.insert_new) as insert_spy:
            written_df = load_source(
                warehouse, str(tmp_path), "raw_deals", APPEND, cutoff
            )
        return insert_spy.call_args.args[0].count(), [
            deal_id for (deal_id,) in collect_sorted_rows(written_df, "deal_id")
        ]

    deals = [raw_row(f"2025-0{month}-01", deal_id=month) for month in "4567"]
    null_timestamp_row = raw_row(deal_id="timeless") | {"_airbyte_extracted_at": None}
    append_input_file(tmp_path, "raw_deals", [*deals, null_timestamp_row])
    assert load_until(at("2025-04-01")) == (1, ["4"])
    assert load_until(at("2025-05-01")) == (1, ["5"])
    append_input_file(tmp_path, "raw_deals", [raw_row("2025-01-01", deal_id="late")])
    assert load_until(at("2025-06-01")) == (4, ["6", "late"])
    assert load_until(None) == (2, ["7", "timeless"])


def test_input_files_are_tracked_by_metadata_and_read_once(spark, tmp_path, warehouse):
    def load():
        written_df = load_source(warehouse, str(tmp_path), "raw_deals", APPEND)
        return [deal_id for (deal_id,) in collect_sorted_rows(written_df, "deal_id")]

    def list_files():
        return sorted(Path(tmp_path, "raw_deals.parquet").iterdir())

    repeated_row = raw_row(deal_id="kept")
    append_input_file(tmp_path, "raw_deals", [repeated_row, raw_row(deal_id="old")])
    with stopped_at(catalog.loaded_files_table("raw_deals")):
        load()
    assert load() == []

    append_input_file(tmp_path, "raw_deals", [repeated_row, raw_row(deal_id="new")])
    first_file, replacement_file = list_files()
    assert first_file.stat().st_size == replacement_file.stat().st_size
    replacement_file.replace(first_file)
    assert load() == ["new"]

    # Corrupt the loaded file but preserve its size and mtime, so any attempt to reread it fails.
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_input_file(tmp_path, "raw_deals", [repeated_row, raw_row(deal_id="added")])
    list_files()[-1].rename(first_file.with_name("part [2].parquet"))
    assert (load(), load()) == (["added"], [])
    assert warehouse[catalog.bronze("raw_deals")].read().count() == 4


def test_initial_sync_begins_at_start_date(spark, warehouse):
    pages = [
        page(
            1,
            make_ticket_updates_payload(
                "2022-12-31T23:59:59Z", "2023-01-01T00:00:00Z", None
            ),
        )
    ]
    empty_df = create_input_df(spark, "raw_tickets", [])
    cursor.append_incremental_tickets(
        warehouse, create_input_df(spark, "ticket_pages", pages), empty_df
    )
    assert collect_sorted_rows(
        warehouse[catalog.RAW_TICKETS].read(), "element_index"
    ) == [(1,)]


@pytest.mark.parametrize(
    "table",
    [
        catalog.RAW_TICKETS,
        catalog.TICKET_CURSOR,
        catalog.ingested_pages_table("tickets"),
    ],
    ids=lambda table: table.name,
)
def test_cursor_advances_per_sync_despite_interruption(spark, warehouse, table):
    history_df = create_input_df(
        spark, "raw_tickets", [ticket(1, updated_at="2025-07-01")]
    )
    pages = [
        page(
            1,
            make_ticket_updates_payload("2025-07-01", "2025-07-05", "2025-07-03"),
            "2025-07-07",
        ),
        page(2, make_ticket_updates_payload("2025-07-04", "2025-07-10"), "2025-07-14"),
        page(3, make_ticket_updates_payload("2025-07-10", "2025-07-11"), "2025-07-21"),
    ]
    first_batch_df = create_input_df(spark, "ticket_pages", pages[:2])
    with stopped_at(table):
        cursor.append_incremental_tickets(warehouse, first_batch_df, history_df)
    cursor.append_incremental_tickets(
        warehouse, create_input_df(spark, "ticket_pages", pages), history_df
    )

    stored = collect_sorted_rows(
        warehouse[catalog.RAW_TICKETS].read(), "page_id", "element_index"
    )
    assert stored == [(1, 1), (1, 2), (2, 1), (3, 1)]
    cursors = collect_sorted_rows(
        warehouse[catalog.TICKET_CURSOR].read(), "cursor_after"
    )
    assert cursors == [(at("2025-07-05"),), (at("2025-07-10"),), (at("2025-07-11"),)]


def test_only_newer_complete_listing_overwrites_table(spark, warehouse):
    incomplete_payload = make_members_payload("d") | {
        "@odata.nextLink": "https://directory.example/?$skiptoken=lost"
    }
    for user_page, expected in [
        (make_user_page(1, incomplete_payload, "2025-07-01"), []),
        (
            make_user_page(2, make_members_payload("a", "b"), "2025-07-07"),
            [("a",), ("b",)],
        ),
        (make_user_page(3, make_members_payload("b"), "2025-07-14"), [("b",)]),
        (make_user_page(4, make_members_payload("c"), "2025-07-10"), [("b",)]),
        (make_user_page(5, incomplete_payload, "2025-07-21"), [("b",)]),
    ]:
        listings.refresh_listings(
            warehouse, create_input_df(spark, "directory_pages", [user_page])
        )
        assert (
            collect_sorted_rows(warehouse[catalog.LISTED_USERS].read(), "id")
            == expected
        )


def test_bronze_views_are_registered_for_sql(spark, sample_dir):
    views = {queries.bronze_users: "raw_users", queries.bronze_tickets: "raw_tickets"}
    for view, table in views.items():
        view(spark, sample_dir)
        assert (
            spark.table(view.__name__).count()
            == read_raw(spark, sample_dir, table).count()
        )


def test_user_view_handles_missing_manager_column(spark):
    raw_users_df = create_input_df(spark, "raw_users", [user("a", boss="b")]).drop(
        "manager"
    )
    assert collect_sorted_rows(user_view(raw_users_df), "user_id", "manager") == [
        ("a", None)
    ]


def test_ticket_lookup_matches_any_json_encoding_of_id(spark):
    rows = [
        ticket(7),
        ticket("7"),
        ticket(77),
        raw_ticket('{"id": "\\u0037"}'),
        ticket(1, x=7),
    ]
    assert (
        get_ticket_versions(create_input_df(spark, "raw_tickets", rows), 7, []).count()
        == 3
    )
