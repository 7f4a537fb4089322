"""Full-refresh (overwrite) directory sync, which drops users and groups deleted at the source."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel import catalog
from cupel.bronze.pages import (
    GROUPS,
    USERS,
    Feed,
    check_sync_completeness,
    explode_page_elements,
    filter_feed_pages,
)
from cupel.bronze.records import group_rows, user_rows
from cupel.functions.times import timestamp_literal
from cupel.sources.tables import Table, Warehouse
from cupel.threads import run_concurrently


def refresh_listings(warehouse: Warehouse, directory_pages: DataFrame) -> None:
    """Overwrite the user and group listings with each feed's latest complete sync.

    Incomplete syncs are ignored because they would drop records that still exist. Syncs older
    than the stored one are also ignored. A table is empty until its first complete sync.
    """
    complete_syncs = check_sync_completeness(directory_pages).filter("is_complete")
    feed_syncs = complete_syncs.filter(
        F.col("stream_name").isin(USERS.name, GROUPS.name)
    )
    latest_sync_by_feed = dict(
        feed_syncs.groupBy("stream_name").agg(F.max("synced_at")).collect()
    )

    def refresh_table(
        feed: Feed, table: Table, to_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        synced_at = latest_sync_by_feed.get(feed.name)
        label = f"sync-{synced_at:%Y%m%dT%H%M%S%f}" if synced_at else "sync"
        if any(write.label >= label for write in table.live_writes()):
            return
        is_latest_sync = (
            F.col("synced_at") == timestamp_literal(synced_at)
            if synced_at
            else F.lit(False)
        )
        pages = filter_feed_pages(directory_pages, feed).filter(is_latest_sync)
        table.replace(to_rows(explode_page_elements(pages, feed)), label)

    run_concurrently(
        warehouse.spark,
        lambda: refresh_table(USERS, warehouse[catalog.LISTED_USERS], user_rows),
        lambda: refresh_table(GROUPS, warehouse[catalog.LISTED_GROUPS], group_rows),
    )
