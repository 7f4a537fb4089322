"""Warehouse table definitions, grouped by layer."""

from collections.abc import Sequence

from cupel.sources import files
from cupel.sources.tables import TableName, Warehouse
from cupel.sources.versions import VersionedFolder

LAYERS = ("bronze", "silver", "gold", "reports", "state", "audit")

_MAPPING_KEY = ("source_system", "source_user_id")

# Bronze: raw records as fetched from the source.
RAW_USERS = TableName("bronze", "raw_users", ("_airbyte_raw_id",))
RAW_GROUPS = TableName("bronze", "raw_groups", ("_airbyte_raw_id",))
RAW_TICKETS = TableName("bronze", "raw_tickets", ("_airbyte_ab_id",))
LISTED_USERS = TableName("bronze", "listed_users")
LISTED_GROUPS = TableName("bronze", "listed_groups")

# Silver: one typed, current row per key.
STAFF = TableName("silver", "staff_golden_record", ("ms_graph_id",))
STAFF_XREF = TableName("silver", "staff_xref", ("surrogate_key",))
XREF = TableName("silver", "xref_all_systems", _MAPPING_KEY)
TICKETS = TableName("silver", "silver_tickets", ("ticket_id",))
CONTACTS = TableName("silver", "silver_contacts", ("contact_id",))
DEALS = TableName("silver", "silver_deals", ("deal_id",))
ISSUES = TableName("silver", "silver_issues", ("issue_id",))

# The same deals and issues with their source-system user ids, which are used to relink them.
CURRENT_DEALS = TableName("silver", "current_deals", ("deal_id",))
CURRENT_ISSUES = TableName("silver", "current_issues", ("issue_id",))

# Gold: report-ready tables, fully overwritten on each build.
DIM_STAFF = TableName("gold", "dim_staff")
TICKET_SUMMARY = TableName("gold", "ticket_summary")
DAILY_METRICS = TableName("gold", "daily_metrics")
SLA_PERFORMANCE = TableName("gold", "sla_performance")
SALES_DEALS = TableName("gold", "sales_deals")
SUPPORT_TICKETS = TableName("gold", "support_tickets")
TICKET_FEATURES = TableName("gold", "ticket_features")

CATEGORY_MODEL = TableName("models", "ticket_category")

# Tables maintained by streaming jobs, and their state tables.
LIVE_TICKETS = TableName("silver", "live_tickets", ("ticket_id",))
LIVE_STAFF = TableName("silver", "live_staff", ("ms_graph_id",))
LIVE_SALES_DEALS = TableName("gold", "live_sales_deals", ("deal_id",))
LIVE_OPEN_BACKLOG = TableName("gold", "live_open_backlog")
LIVE_SYNC_VOLUME = TableName("gold", "live_sync_volume")
ACCOUNT_STATES = TableName("state", "directory_accounts", ("ms_graph_id",))
TICKET_STATES = TableName("state", "backlog_tickets", ("ticket_id",))
DAILY_SEEN_TICKETS = TableName(
    "state", "tickets_seen_per_day", ("sync_date", "ticket_id")
)

# Incremental state that lets the daily build avoid reparsing old payloads.
TICKET_CURSOR = TableName("state", "ticket_cursor")
LANDED_TICKET_IDS = TableName("state", "landed_ticket_ids", ("_airbyte_ab_id",))

# Data quality results, and skipped or quarantined rows.
STAFF_QUALITY = TableName("audit", "staff_quality_report")
TICKET_QUALITY = TableName("audit", "ticket_quality_report")
GOLD_QUALITY = TableName("audit", "gold_quality_report")
STAFF_GATE_RESULTS = TableName("audit", "staff_gate_results")
TICKET_GATE_RESULTS = TableName("audit", "ticket_gate_results")
STALE_MAPPINGS = TableName("audit", "stale_mappings")
MODEL_QUALITY = TableName("audit", "model_quality")
SKIPPED_TICKETS = TableName("audit", "skipped_tickets", ("_airbyte_ab_id",))
QUARANTINED_TICKETS = TableName("audit", "quarantined_tickets", ("_airbyte_ab_id",))


def bronze(source: str) -> TableName:
    """Return the bronze table for an input table. Raw tables are keyed by the loader's row id."""
    if source == RAW_TICKETS.name:
        return RAW_TICKETS
    return TableName(
        "bronze", source, RAW_USERS.keys if source.startswith("raw_") else ()
    )


def loaded_files_table(source: str) -> TableName:
    """Return the ledger table of a source's files that are fully loaded into bronze."""
    return TableName(
        "state", f"loaded_{source}_files", ("path", "length", "modificationTime")
    )


def partial_files_table(source: str) -> TableName:
    """Return the table of a source's partially loaded files and their ``loaded_until`` watermark."""
    return TableName("state", f"begun_{source}_files", loaded_files_table(source).keys)


def report(name: str) -> TableName:
    """Return the table that stores a report's output."""
    return TableName("reports", name)


def ingested_pages_table(feed: str) -> TableName:
    """Return the ledger table of an API feed's processed pages."""
    return TableName("state", f"landed_{feed}_pages", ("page_id",))


def rejects_table(feed: str) -> TableName:
    """Return the table of an API feed's rejected pages and records."""
    return TableName("audit", f"rejected_{feed}")


def list_stored_tables(warehouse: Warehouse) -> list[TableName]:
    """List the tables that have a directory in the warehouse."""
    declared = {
        (table.layer, table.name): table
        for table in globals().values()
        if isinstance(table, TableName)
    }
    table_ids = (
        tuple(table_dir.split("/")[-2:])
        for table_dir in _list_table_dirs(warehouse, LAYERS)
    )
    return [declared.get(table_id) or TableName(*table_id) for table_id in table_ids]


def register_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each stored table as a temp view with the same name."""
    for table in list_stored_tables(warehouse):
        if warehouse[table].exists():
            warehouse[table].read().createOrReplaceTempView(table.name)


def superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the folders no longer referenced by any table or model, so their owner can expire them."""
    table_dirs = _list_table_dirs(warehouse, (*LAYERS, "models"))
    stores = (VersionedFolder(warehouse.spark, table_dir) for table_dir in table_dirs)
    return [folder for store in stores for folder in store.superseded_folders()]


def _list_table_dirs(warehouse: Warehouse, layers: Sequence[str]) -> list[str]:
    return [
        path
        for layer in layers
        for path in files.find(warehouse.spark, warehouse.path(layer, "*"))
    ]
