"""Tests that streaming jobs match a full load regardless of input order, batching and failures."""

from random import Random

import pytest

from cupel import catalog
from cupel.bronze.views import user_view
from cupel.identity.staff import (
    STAFF_COLUMNS,
    directory_accounts,
    build_golden_record,
    deduplicate_internal_accounts,
)
from cupel.run_times import AS_OF
from cupel.streaming import batches, queries
from cupel.streaming.jobs import StreamingJobs
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    append_input_file,
    create_input_df,
    ticket,
    user,
    write_tables,
)
from tests.stops import stopped_at
from tests.support import assert_same_rows, run_reference_sql, collect_sorted_rows

# Maps each job to its streaming source table and the last table written by each micro-batch.
JOBS = {
    "land_tickets": ("ticket_pages", catalog.ingested_pages_table("tickets")),
    "upsert_tickets": ("raw_tickets", catalog.LIVE_TICKETS),
    "upsert_staff": ("raw_users", catalog.ACCOUNT_STATES),
    "sales_deals": ("raw_deals", catalog.LIVE_SALES_DEALS),
    "open_backlog": ("raw_tickets", catalog.TICKET_STATES),
    "sync_volume": ("raw_tickets", catalog.DAILY_SEEN_TICKETS),
}


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_input_matches_reference_after_failure_and_replay(
    spark, tmp_path, warehouse, job
):
    source_table, last_written_table = JOBS[job]
    tables = generate_edge_case_tables(seed=2)
    rows = tables[source_table]
    Random(job).shuffle(rows)
    data_dir = write_tables(tmp_path / "input", **tables | {source_table: rows[0::4]})
    start_query = getattr(StreamingJobs(warehouse, data_dir, files_per_batch=1), job)

    append_input_file(data_dir, source_table, rows[1::4])
    start_query().awaitTermination()
    # Delete the commit log entry so that Spark replays a fully applied micro-batch.
    for commit_file in (tmp_path / "warehouse" / "checkpoints" / job / "commits").glob(
        "*1*"
    ):
        commit_file.unlink()
    start_query().awaitTermination()
    append_input_file(data_dir, source_table, rows[2::4])
    with stopped_at(last_written_table):
        start_query().awaitTermination()
    append_input_file(data_dir, source_table, [])
    start_query().awaitTermination()
    append_input_file(data_dir, source_table, rows[3::4])

    query_name = f"stream_{job}"
    actual_df = getattr(queries, query_name)(spark, data_dir, warehouse.root).drop(
        "_airbyte_data"
    )
    expected_df = run_reference_sql(data_dir, query_name)
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_upsert_staff_matches_full_load_after_every_batch(spark, warehouse):
    shared_email = "shared@corp.example"
    input_batches = [
        [
            user("report", boss="boss"),
            user("first", mail=shared_email),
            user("aide", boss="first"),
        ],
        [user("boss"), user("second", "2025-05-01", mail=shared_email)],
        [user("second", "2025-06-01"), user("boss", "2025-01-01", userType="Guest")],
        [
            user("boss", "2025-06-01", userType="Guest"),
            user("aide", "2025-06-01", mail=shared_email),
        ],
    ]
    all_rows = []
    for batch_rows in input_batches:
        all_rows += batch_rows
        batches.upsert_staff(
            warehouse, user_view(create_input_df(spark, "raw_users", batch_rows))
        )
        accounts_df = deduplicate_internal_accounts(
            directory_accounts(user_view(create_input_df(spark, "raw_users", all_rows)))
        )
        expected_df = build_golden_record(accounts_df, AS_OF).select(*STAFF_COLUMNS)
        assert_same_rows(warehouse[catalog.LIVE_STAFF].read(), expected_df)


def test_open_backlog_decrements_counts_and_deletes_empty_groups(tmp_path, warehouse):
    append_input_file(
        tmp_path, "raw_tickets", [ticket(1, status=2, group_id=1, is_escalated=True)]
    )
    query = StreamingJobs(
        warehouse, str(tmp_path), every="100 milliseconds"
    ).open_backlog()
    backlog_table = warehouse[catalog.LIVE_OPEN_BACKLOG]
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(backlog_table.read()) == [(1, "Unknown", 1, 1)]
        append_input_file(
            tmp_path, "raw_tickets", [ticket(1, status=3), ticket(2, status=5)]
        )
        query.processAllAvailable()
        assert collect_sorted_rows(backlog_table.read()) == [(None, "Unknown", 1, 0)]
    finally:
        query.stop()


def test_sync_volume_cannot_resume_without_checkpoint(spark, awkward_dir, warehouse):
    batches.count_sync_volume(
        warehouse, create_input_df(spark, "raw_tickets", [ticket(1)]), batch_id=0
    )
    with pytest.raises(RuntimeError, match="cannot be continued"):
        StreamingJobs(warehouse, awkward_dir).sync_volume()


def test_pending_files_are_processed_in_size_limited_batches(tmp_path, warehouse):
    for ticket_id in range(3):
        append_input_file(tmp_path, "raw_tickets", [ticket(ticket_id)])
    StreamingJobs(
        warehouse, str(tmp_path), bytes_per_batch=1
    ).upsert_tickets().awaitTermination()
    tickets_table = warehouse[catalog.LIVE_TICKETS]
    assert (tickets_table.next_number(), tickets_table.read().count()) == (4, 3)
