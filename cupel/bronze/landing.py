"""Exactly-once ingestion of API pages into bronze across reruns, failures and duplicate deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cupel import catalog
from cupel.bronze.pages import (
    GROUPS,
    TICKETS,
    USERS,
    Feed,
    explode_page_elements,
    select_pages,
    extract_rejects,
    filter_feed_pages,
)
from cupel.bronze.records import group_rows, ticket_rows, user_rows
from cupel.operators.joins import join_dimension
from cupel.operators.merge import filter_to_key_range, filter_new_keys
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table, TableName, Warehouse
from cupel.threads import run_concurrently


class PageIngestion:
    """Ingests into ``target`` the pages of a feed that are not yet recorded in its ledger.

    The ledger is written last. If an ingestion fails before then, the retry gets the same write
    label and uses it to find the pages already written to each table.
    """

    def __init__(
        self, warehouse: Warehouse, feed: Feed, pages: DataFrame, target: TableName
    ) -> None:
        self._feed = feed
        self._target = warehouse[target]
        self._rejects = warehouse[catalog.rejects_table(feed.name)]
        self._ledger = warehouse[catalog.ingested_pages_table(feed.name)]
        self._label = f"landing-{self._ledger.next_number()}"
        self._in_target = self._left_by_attempts(self._target)
        if self._ledger.exists():
            # Compare only page ids to avoid shuffling the bodies of already ingested pages.
            page_ids = pages.select("page_id").distinct()
            new_ids = materialize(
                filter_new_keys(
                    page_ids, self._ledger.read_near(page_ids), page_ids.columns
                )
            )
            pages = join_dimension(
                filter_to_key_range(pages, new_ids, "page_id"),
                new_ids,
                page_ids.columns,
                "inner",
            )
        self.elements = materialize(explode_page_elements(pages, feed))

    def is_needless(self) -> bool:
        """Return whether all pages are already ingested. The first run always proceeds, to create the tables."""
        return self._ledger.exists() and self.elements.isEmpty()

    def store(self, rows: DataFrame) -> None:
        """Append the rows built from ``elements``, and quarantine invalid pages and records."""
        rows = filter_new_keys(rows, self._in_target, ["page_id"])
        rejects = extract_rejects(self.elements, self._feed)
        rejects = filter_new_keys(
            rejects, self._left_by_attempts(self._rejects), ["page_id"]
        )
        run_concurrently(
            self._target.spark,
            lambda: self._target.append(rows, self._label),
            lambda: self._rejects.append(rejects, self._label),
        )

    def finish(self) -> None:
        """Record the pages in the ledger, including any written only by a failed attempt."""
        ingested_ids = select_pages(self.elements).select("page_id")
        if self._in_target is not None:
            ingested_ids = ingested_ids.union(self._in_target).distinct()
        self._ledger.append(ingested_ids, self._label)
        for table in (self._ledger, self._target, self._rejects):
            table.gather_appends()

    def _left_by_attempts(self, table: Table) -> DataFrame | None:
        prior_writes = table.labelled(self._label)
        return (
            table.read_writes(prior_writes).select("page_id").distinct()
            if prior_writes
            else None
        )


def land_users(warehouse: Warehouse, directory_pages: DataFrame) -> None:
    """Append the member users from new user pages to bronze."""
    pages = filter_feed_pages(directory_pages, USERS)
    _ingest_pending_pages(
        PageIngestion(warehouse, USERS, pages, catalog.RAW_USERS), user_rows
    )


def land_groups(warehouse: Warehouse, directory_pages: DataFrame) -> None:
    """Append the groups from new group pages to bronze."""
    pages = filter_feed_pages(directory_pages, GROUPS)
    _ingest_pending_pages(
        PageIngestion(warehouse, GROUPS, pages, catalog.RAW_GROUPS), group_rows
    )


def land_tickets(warehouse: Warehouse, ticket_pages: DataFrame) -> None:
    """Append all tickets from new ticket pages to bronze."""
    _ingest_pending_pages(
        PageIngestion(warehouse, TICKETS, ticket_pages, catalog.RAW_TICKETS),
        ticket_rows,
    )


def _ingest_pending_pages(
    ingestion: PageIngestion, to_rows: Callable[[DataFrame], DataFrame]
) -> None:
    if not ingestion.is_needless():
        ingestion.store(to_rows(ingestion.elements))
        ingestion.finish()
