"""Micro-batch handlers for the streaming jobs.

Late rows must never be dropped, so there is no watermark that would let Spark evict a key's state.
The jobs therefore keep their state in tables, which can grow larger than a state store allows.
Each batch is first reduced to one row per key, and only its changes are written.

Spark replays an interrupted batch on restart. Every handler is idempotent: a retry produces the
same tables regardless of where the first attempt stopped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel import catalog
from cupel.crm import deals
from cupel.desk import terms
from cupel.desk.tickets import get_latest_tickets, with_ticket_id
from cupel.identity.staff import (
    ACCOUNT_ORDER_COLUMNS,
    STAFF_COLUMNS,
    directory_accounts,
    deduplicate_internal_accounts,
    resolve_managers,
    with_cleaned_manager_id,
)
from cupel.operators.joins import join_dimension
from cupel.operators.merge import (
    filter_to_batch_keys,
    filter_new_keys,
    filter_newer_versions,
    upsert_by_key,
)
from cupel.operators.shapes import union_all
from cupel.sources.raw import EMISSION_ORDER, EXTRACTION_ORDER
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table, Warehouse

_BACKLOG_KEYS = ["group_id", "priority_label"]


def upsert_tickets(warehouse: Warehouse, raw_tickets: DataFrame) -> None:
    """Upsert the ticket versions that were emitted later than the stored ones."""
    warehouse[catalog.LIVE_TICKETS].merge_newer(
        get_latest_tickets(raw_tickets), EMISSION_ORDER
    )


def upsert_sales_deals(
    warehouse: Warehouse, raw_deals: DataFrame, xref_df: DataFrame, staff_df: DataFrame
) -> None:
    """Enrich changed deals with owner details and upsert those newer than the stored version."""
    linked_df = deals.link_owners(deals.current_deals(raw_deals), xref_df)
    enriched_df = deals.sales_deals(linked_df, staff_df, keep=EXTRACTION_ORDER)
    warehouse[catalog.LIVE_SALES_DEALS].merge_newer(enriched_df, EXTRACTION_ORDER)


def upsert_staff(warehouse: Warehouse, users_df: DataFrame) -> None:
    """Incrementally update the golden record to match a full load of all rows so far.

    The state table keeps the latest version of every account, including excluded ones, because any
    of them may become the surviving record when another account releases an email address.
    """
    staff_table = warehouse[catalog.LIVE_STAFF]
    state_table = warehouse[catalog.ACCOUNT_STATES]
    previous_df = state_table.read_if_exists()
    incoming_df = materialize(directory_accounts(users_df))
    if previous_df is None:
        deduplicated_df = deduplicate_internal_accounts(incoming_df)
        staff_table.replace(
            resolve_managers(deduplicated_df, deduplicated_df).select(*STAFF_COLUMNS)
        )
        state_table.merge(incoming_df)
        return
    changed_df = materialize(
        filter_newer_versions(
            incoming_df, previous_df, state_table.keys, ACCOUNT_ORDER_COLUMNS
        )
    )
    _recompute_affected_staff(staff_table, previous_df, changed_df)
    state_table.merge(changed_df)


def _recompute_affected_staff(
    staff_table: Table, previous_df: DataFrame, changed_df: DataFrame
) -> None:
    """Rerun deduplication for changed accounts' old and new emails, then update manager links."""
    stored_df = staff_table.read()
    keys = staff_table.keys
    accounts_df = upsert_by_key(previous_df, changed_df, keys)
    old_and_new_df = filter_to_batch_keys(previous_df, changed_df, keys).unionByName(
        changed_df
    )
    emails_df = materialize(old_and_new_df.select("email").distinct())
    survivors_df = materialize(
        deduplicate_internal_accounts(
            join_dimension(accounts_df, emails_df, ["email"], "inner")
        )
    )
    existing_keys_df = filter_to_batch_keys(stored_df, emails_df, ["email"]).select(
        *keys
    )
    removed_keys_df = filter_new_keys(existing_keys_df, survivors_df, keys)
    added_keys_df = filter_new_keys(survivors_df.select(*keys), existing_keys_df, keys)

    unaffected_df = filter_new_keys(stored_df, emails_df, ["email"]).select(
        *keys, "staff_id"
    )
    manager_ids_df = materialize(
        removed_keys_df.unionByName(added_keys_df).toDF("manager_id")
    )
    reports_df = join_dimension(
        with_cleaned_manager_id(accounts_df), manager_ids_df, ["manager_id"], "inner"
    )
    reports_df = join_dimension(
        materialize(reports_df.drop("manager_id")), unaffected_df, keys, "inner"
    )
    upserts_df = materialize(survivors_df.unionByName(reports_df))
    staff_lookup_df = unaffected_df.unionByName(
        survivors_df.select(*unaffected_df.columns)
    )
    staff_table.merge(
        resolve_managers(upserts_df, staff_lookup_df).select(*STAFF_COLUMNS),
        gone=removed_keys_df,
    )


def count_open_backlog(
    warehouse: Warehouse, raw_tickets: DataFrame, batch_id: int
) -> None:
    """Update open counts by retracting each changed ticket's old state and adding its new one."""
    state_table = warehouse[catalog.TICKET_STATES]
    columns = [*_BACKLOG_KEYS, "status_label", "is_escalated"]
    changed_df = materialize(get_latest_tickets(raw_tickets, columns))
    retracted_df = changed_df.limit(0)
    if state_table.exists():
        previous_df = state_table.read_near(changed_df)
        changed_df = materialize(
            filter_newer_versions(
                changed_df, previous_df, state_table.keys, EMISSION_ORDER
            )
        )
        retracted_df = filter_to_batch_keys(previous_df, changed_df, state_table.keys)
    changelog_df = changed_df.withColumn("change", F.lit(1))
    changelog_df = changelog_df.unionByName(
        retracted_df.withColumn("change", F.lit(-1))
    )
    increments_df = changelog_df.filter(terms.is_open()).selectExpr(
        *_BACKLOG_KEYS,
        "change AS open_tickets",
        "if(is_escalated, change, 0) AS escalated_tickets",
    )
    _increment_counts_once(
        warehouse[catalog.LIVE_OPEN_BACKLOG], increments_df, _BACKLOG_KEYS, batch_id
    )
    state_table.merge(changed_df)


def count_sync_volume(
    warehouse: Warehouse, raw_tickets: DataFrame, batch_id: int
) -> None:
    """Add the batch to the daily sync counts, counting each distinct ticket once per sync date."""
    seen_table = warehouse[catalog.DAILY_SEEN_TICKETS]
    tickets_df = with_ticket_id(raw_tickets).withColumn(
        "sync_date", F.to_date("_airbyte_emitted_at")
    )
    landed_df = materialize(
        tickets_df.groupBy(*seen_table.keys).agg(F.count("*").alias("landed_rows"))
    )

    first_seen_df = landed_df.filter("ticket_id IS NOT NULL").select(*seen_table.keys)
    if seen_table.exists():
        first_seen_df = materialize(
            filter_new_keys(
                first_seen_df, seen_table.read_near(landed_df), seen_table.keys
            )
        )

    row_counts_df = landed_df.selectExpr(
        "sync_date",
        "landed_rows",
        "if(ticket_id IS NULL, landed_rows, 0) AS skipped_rows",
    )
    increments_df = union_all(
        [row_counts_df, first_seen_df.selectExpr("sync_date", "1 AS distinct_tickets")]
    )
    _increment_counts_once(
        warehouse[catalog.LIVE_SYNC_VOLUME], increments_df, ["sync_date"], batch_id
    )
    seen_table.append(first_seen_df.sortWithinPartitions("sync_date"))
    seen_table.gather_appends()


def _increment_counts_once(
    counts_table: Table, increments_df: DataFrame, keys: list[str], batch_id: int
) -> None:
    """Add increments to the stored counts once per batch, dropping rows whose counts are all zero.

    Call this before committing the job's state: the increments depend on the pre-batch state, which
    a replayed batch can only read if it has not been updated yet.
    """
    label = f"batch-{batch_id}"
    if counts_table.labelled(label):
        return
    if counts_table.exists():
        increments_df = counts_table.read().unionByName(increments_df)
    measures = [name for name in increments_df.columns if name not in keys]
    totals_df = increments_df.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in measures)
    )
    counts_table.replace(totals_df.filter(F.greatest(*measures) > 0), label)
