"""Tests for the staff golden record rules and key stability across loads."""

from pyspark.sql import functions as F

from cupel import catalog
from cupel.bronze.views import user_view
from cupel.identity import loads, staff, xref
from tests.builders import at, create_input_df, user
from tests.stops import stopped_at
from tests.support import assert_same_rows, collect_by_key, collect_sorted_rows

MAY, JUNE = at("2025-05-01"), at("2025-06-30")


def users(spark, *rows):
    return user_view(create_input_df(spark, "raw_users", list(rows)))


def test_account_exclusion_uses_latest_version(spark):
    users_df = users(
        spark,
        user("became_guest"),
        user(" became_guest ", userType="Guest"),
        user("no_login", userPrincipalName=None, mail="x@corp.example"),
        user("external", userPrincipalName="a#EXT#@corp.example", userType="Guest"),
        user("earlier", "2025-03-01", mail="SHARED@corp.example "),
        user("later", mail="shared@corp.example", userType=None),
    )
    excluded_df = staff.find_excluded_accounts(staff.directory_accounts(users_df))
    assert collect_sorted_rows(
        excluded_df, "ms_graph_id", "reason", "kept_ms_graph_id"
    ) == [
        ("became_guest", "guest", None),
        ("earlier", "duplicate_email", "later"),
        ("external", "external", None),
        ("no_login", "no_login", None),
    ]


def test_phone_falls_back_to_first_business_phone(spark):
    phones_by_user = {
        "none": [],
        "null": [None, "2"],
        "blank": [" "],
        "first": [" 1 ", "2"],
    }
    rows = [
        user(name, mobilePhone=" ", businessPhones=phones)
        for name, phones in phones_by_user.items()
    ]
    actual = collect_by_key(
        staff.directory_accounts(users(spark, *rows)), "ms_graph_id", "phone"
    )
    assert actual == {"none": None, "null": None, "blank": "", "first": "1"}


def test_account_enabled_accepts_string_values(spark):
    users_df = users(spark, user("false"), user("False"))
    users_df = users_df.withColumn("account_enabled", F.col("user_id"))
    is_active_by_id = collect_by_key(
        staff.directory_accounts(users_df), "ms_graph_id", "is_active"
    )
    assert is_active_by_id == {"false": False, "False": True}


def test_merge_and_rebuild_preserve_migrated_staff_ids(spark, warehouse):
    table = warehouse[catalog.STAFF]
    initial_df = loads.rebuild_staff(
        table, users(spark, user("boss", jobTitle="Lead")), MAY
    )
    table.replace(initial_df.withColumn("staff_id", F.lit("migrated")))
    updates_df = users(
        spark, user("boss", "2025-06-01"), user("new", "2025-06-01", boss="boss")
    )
    for load in (loads.merge_new_staff, loads.rebuild_staff):
        load(table, updates_df, JUNE)
        stored_df = table.read()
        assert (
            collect_by_key(stored_df, "ms_graph_id", "staff_id")["boss"] == "migrated"
        )
        assert collect_sorted_rows(
            stored_df, "ms_graph_id", "manager_staff_id", "job_title", "_loaded_at"
        ) == [
            ("boss", None, None, MAY),
            ("new", "migrated", None, JUNE),
        ]


def test_staff_load_is_atomic_and_idempotent(spark, warehouse):
    staff_table = warehouse[catalog.STAFF]
    xref_table = warehouse[catalog.STAFF_XREF]
    loads.merge_new_staff(staff_table, users(spark, user("leaver")), MAY)
    before_df = staff_table.read()
    updates_df = users(
        spark, user("new", "2025-06-01", boss="leaver"), user("too_late", "2025-04-01")
    )
    with stopped_at(catalog.STAFF):
        loads.merge_new_staff(staff_table, updates_df, JUNE)
    assert_same_rows(staff_table.read(), before_df)

    snapshots = []
    for run_time in (JUNE, at("2025-07-01")):
        loads.merge_new_staff(staff_table, updates_df, run_time)
        loads.insert_directory_mappings(xref_table, staff_table.read(), run_time)
        snapshots.append(
            (
                collect_sorted_rows(staff_table.read()),
                collect_sorted_rows(xref_table.read()),
            )
        )
    assert snapshots[0] == snapshots[1]
    managers = collect_by_key(staff_table.read(), "ms_graph_id", "manager_ms_graph_id")
    assert managers == {"leaver": None, "new": "leaver"}


def test_merge_mappings_preserves_other_source_systems(spark, warehouse):
    table = warehouse[catalog.XREF]
    accounts_df = staff.deduplicate_internal_accounts(
        staff.directory_accounts(users(spark, user("a")))
    )
    mappings_df = xref.build_directory_mappings(accounts_df)
    loads.merge_mappings(table, mappings_df, MAY)
    loads.merge_mappings(
        table, mappings_df.withColumn("source_system", F.lit(xref.CRM.name)), JUNE
    )
    updated_at_by_system = collect_by_key(table.read(), "source_system", "_updated_at")
    assert updated_at_by_system == {xref.DIRECTORY: MAY, xref.CRM.name: JUNE}
