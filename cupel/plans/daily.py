"""Daily pipeline: ingest new data into bronze, then build and test silver and gold."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel import catalog
from cupel.bronze import cursor, landing
from cupel.bronze.sources import SYNC_MODES, load_source
from cupel.bronze.views import user_view
from cupel.crm import contacts, deals
from cupel.desk import loads as desk
from cupel.desk import marts
from cupel.identity import loads as identity
from cupel.identity import xref
from cupel.identity.staff import build_staff_dimension
from cupel.operators.shapes import count_rows, create_literal_df, union_all
from cupel.plans.steps import Step, format_run_name, run_steps
from cupel.quality import suites
from cupel.quality.rules import Suite, store_report
from cupel.sources.raw import EXTRACTION_ORDER, read_raw
from cupel.sources.tables import TableName, Warehouse
from cupel.workforce import issues

TABLES = (
    catalog.RAW_USERS,
    catalog.RAW_GROUPS,
    catalog.RAW_TICKETS,
    catalog.STAFF,
    catalog.XREF,
    catalog.TICKETS,
    catalog.CONTACTS,
    catalog.DEALS,
    catalog.ISSUES,
    catalog.DIM_STAFF,
    catalog.TICKET_SUMMARY,
    catalog.DAILY_METRICS,
    catalog.SLA_PERFORMANCE,
    catalog.SALES_DEALS,
    catalog.SUPPORT_TICKETS,
)

# How each table identifies a row's person: by a column, or by a role's foreign key to staff.
_PERSON_COLUMNS = {
    catalog.STAFF: "ms_graph_id",
    catalog.DIM_STAFF: "ms_graph_id",
    catalog.XREF: "ms_graph_id",
    catalog.SALES_DEALS: "deal_owner_email",
    catalog.SUPPORT_TICKETS: "requester_email",
}
_PERSON_ROLES = {catalog.DEALS: "owner", catalog.ISSUES: "assignee"}


def run_daily_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_time: datetime,
    *,
    back_dated: bool = False,
    by_marks: bool = False,
) -> DataFrame:
    """Update the warehouse in ``output_dir`` and return the row count of each table.

    Rerunning with the same ``run_time`` skips the steps that already succeeded. Data quality
    failures are recorded in the audit layer and do not stop the build.

    A ``back_dated`` run defers all API pages, and rows extracted after ``run_time``, to later runs.
    By default, silver processes all new bronze rows. With ``by_marks``, it loads only the staff,
    tickets and contacts past its high-water marks, and therefore misses late-arriving rows.
    """
    warehouse = Warehouse(spark, output_dir)
    build = DailyBuild(warehouse, input_dir, run_time, back_dated, by_marks)
    run_steps(warehouse, build.steps(), run_time)
    counts_df = count_rows(
        {table.name: warehouse[table].read() for table in TABLES}, "table_name"
    )
    table_layers = [(table.name, table.layer) for table in TABLES]
    layers_df = create_literal_df(
        spark, table_layers, "table_name string, layer string"
    )
    return F.broadcast(layers_df).join(counts_df, "table_name")


def count_rows_per_person(warehouse: Warehouse) -> DataFrame:
    """Count the rows of each built table per person. Unattributed rows have a null person."""
    person_dfs = []
    for table in TABLES:
        df = warehouse[table].read()
        person_col = _PERSON_COLUMNS.get(table, "string(NULL)")
        if role := _PERSON_ROLES.get(table):
            staff_df = warehouse[catalog.STAFF].read()
            person_col = "ms_graph_id"
            df = xref.enrich_with_staff(
                df, staff_df, **{role: {person_col: person_col}}
            )
        person_dfs.append(
            df.selectExpr(f"'{table.name}' AS table_name", f"{person_col} AS person")
        )
    return (
        union_all(person_dfs)
        .groupBy("table_name", "person")
        .agg(F.count("*").alias("row_count"))
    )


@dataclass(frozen=True)
class DailyBuild:
    """The steps of a daily run. Each is named after its target table and reads persisted tables."""

    warehouse: Warehouse
    input_dir: str
    run_time: datetime
    back_dated: bool = False
    by_marks: bool = False

    def steps(self) -> list[Step]:
        """Return all steps in dependency order."""
        account_tables = " ".join(
            system.accounts_table for system in xref.SOURCE_SYSTEMS
        )
        dependencies = {
            self.raw_users: "",
            self.raw_groups: "",
            self.raw_tickets: "",
            self.staff_golden_record: "raw_users",
            self.xref_all_systems: f"staff_golden_record {account_tables}",
            self.landed_ticket_ids: "raw_tickets",
            self.silver_tickets: "raw_tickets landed_ticket_ids",
            self.silver_contacts: "raw_contacts",
            self.current_deals: "raw_deals",
            self.current_issues: "raw_issues",
            self.silver_deals: "current_deals xref_all_systems",
            self.silver_issues: "current_issues xref_all_systems",
            self.dim_staff: "staff_golden_record",
            self.ticket_summary: "silver_tickets",
            self.daily_metrics: "silver_tickets",
            self.sla_performance: "silver_tickets",
            self.sales_deals: "silver_deals dim_staff",
            self.support_tickets: "silver_tickets xref_all_systems dim_staff desk_groups",
            self.staff_quality_report: "xref_all_systems",
            self.ticket_quality_report: "silver_tickets landed_ticket_ids",
            self.gold_quality_report: "ticket_summary daily_metrics sla_performance",
        }
        build_steps = [
            Step(func.__name__, func, upstream.split())
            for func, upstream in dependencies.items()
        ]
        load_only_sources = SYNC_MODES.keys() - {step.name for step in build_steps}
        return [
            *(
                Step(name, partial(self._load_source, name))
                for name in sorted(load_only_sources)
            ),
            *build_steps,
        ]

    def raw_users(self) -> None:
        """Load externally ingested users, then ingest the new directory pages."""
        self._load_source("raw_users")
        landing.land_users(self.warehouse, self._pages("directory_pages"))

    def raw_groups(self) -> None:
        """Ingest the new pages of directory groups."""
        landing.land_groups(self.warehouse, self._pages("directory_pages"))

    def raw_tickets(self) -> None:
        """Load externally ingested tickets, then append the fetched tickets past the cursor."""
        self._load_source("raw_tickets")
        self.landed_ticket_ids()
        history_df = self._read(catalog.LANDED_TICKET_IDS).filter("page_id IS NULL")
        cursor.append_incremental_tickets(
            self.warehouse, self._pages("ticket_pages"), history_df
        )

    def staff_golden_record(self) -> None:
        """Merge staff from all bronze rows, so that late-arriving managers are also resolved."""
        merge_fn = identity.merge_new_staff if self.by_marks else identity.merge_staff
        users_df = user_view(self._read(catalog.RAW_USERS))
        merge_fn(self.warehouse[catalog.STAFF], users_df, self.run_time)

    def xref_all_systems(self) -> None:
        """Rematch all accounts and record the existing mappings that have become stale."""
        accounts_df = xref.get_current_accounts(
            lambda name: self._read(catalog.bronze(name))
        )
        tables = self.warehouse[catalog.XREF], self.warehouse[catalog.STALE_MAPPINGS]
        identity.rematch_accounts(
            *tables, accounts_df, self._read(catalog.STAFF), self.run_time
        )

    def silver_tickets(self) -> None:
        """Merge the tickets ingested since the last run, then optimize the table for reads."""
        table = self.warehouse[catalog.TICKETS]
        label = format_run_name(self.run_time)
        if not (self.by_marks and table.exists()):
            desk.load_tickets_from_bronze(self.warehouse, self.run_time)
        elif not table.labelled(label):
            bronze_df, index_df = map(
                self._read, [catalog.RAW_TICKETS, catalog.LANDED_TICKET_IDS]
            )
            desk.merge_recent_tickets(table, bronze_df, self.run_time, label, index_df)
        table.settle()

    def landed_ticket_ids(self) -> None:
        """Index each new payload's id and update time for the cursor, silver and quality tests."""
        table = self.warehouse[catalog.LANDED_TICKET_IDS]
        bronze_table = self.warehouse[catalog.RAW_TICKETS]
        if table.exists() and "updated_at" not in table.read().columns:
            # Reset an index that contains only ids, so that it is rebuilt from all of bronze.
            table.replace(cursor.build_ticket_index(bronze_table.read()).limit(0))
        if new_batch := bronze_table.unseen_by(table):
            new_df, label = new_batch
            table.gather_appends()
            table.insert_new(cursor.build_ticket_index(new_df), label)

    def silver_contacts(self) -> None:
        """Merge the contacts ingested since the last run."""
        table = self.warehouse[catalog.CONTACTS]
        bronze_table = self.warehouse[catalog.bronze("raw_contacts")]
        if self.by_marks:
            contacts.merge_new_contacts(table, bronze_table.read(), self.run_time)
        else:
            contacts.load_contacts_from_bronze(table, bronze_table, self.run_time)

    def current_deals(self) -> None:
        """Merge the deal versions ingested since the last run."""
        self._merge_landed(catalog.CURRENT_DEALS, "raw_deals", deals.current_deals)

    def current_issues(self) -> None:
        """Merge the issue versions ingested since the last run."""
        self._merge_landed(catalog.CURRENT_ISSUES, "raw_issues", issues.current_issues)

    def silver_deals(self) -> None:
        """Relink all deals and merge the changes. A new mapping can resolve an old deal's owner."""
        input_dfs = map(self._read, [catalog.CURRENT_DEALS, catalog.XREF])
        deals_df = deals.silver_deals(*input_dfs, self.run_time)
        self.warehouse[catalog.DEALS].merge_changed(deals_df, ignoring=["_loaded_at"])

    def silver_issues(self) -> None:
        """Relink all issues and merge the changes. A new mapping can also affect old issues."""
        issues_df = issues.silver_issues(
            *map(self._read, [catalog.CURRENT_ISSUES, catalog.XREF])
        )
        self.warehouse[catalog.ISSUES].merge_changed(issues_df)

    def dim_staff(self) -> None:
        """Overwrite the staff dimension."""
        self.warehouse[catalog.DIM_STAFF].replace(
            build_staff_dimension(self._read(catalog.STAFF))
        )

    def ticket_summary(self) -> None:
        """Overwrite the ticket summary."""
        table = self.warehouse[catalog.TICKET_SUMMARY]
        desk.publish_ticket_summary(table, self._read(catalog.TICKETS), self.run_time)

    def daily_metrics(self) -> None:
        """Overwrite the daily metrics."""
        table = self.warehouse[catalog.DAILY_METRICS]
        desk.publish_daily_metrics(table, self._read(catalog.TICKETS), self.run_time)

    def sla_performance(self) -> None:
        """Overwrite the SLA report."""
        table = self.warehouse[catalog.SLA_PERFORMANCE]
        desk.publish_sla_performance(table, self._read(catalog.TICKETS), self.run_time)

    def sales_deals(self) -> None:
        """Overwrite the mart of deals enriched with owner details."""
        deals_df = deals.sales_deals(
            self._read(catalog.DEALS), self._read(catalog.DIM_STAFF)
        )
        self.warehouse[catalog.SALES_DEALS].replace(deals_df)

    def support_tickets(self) -> None:
        """Overwrite the mart of tickets enriched with staff and group details."""
        tables = [
            catalog.TICKETS,
            catalog.XREF,
            catalog.DIM_STAFF,
            catalog.bronze("desk_groups"),
        ]
        tickets_df = marts.support_tickets(*map(self._read, tables))
        self.warehouse[catalog.SUPPORT_TICKETS].replace(tickets_df)

    def staff_quality_report(self) -> None:
        """Run data quality tests on bronze users, staff and the cross-reference."""
        self._report(
            catalog.STAFF_QUALITY,
            suites.STAFF_RULES,
            bronze_users=user_view(self._read(catalog.RAW_USERS)),
            staff=self._read(catalog.STAFF),
            xref=self._read(catalog.XREF),
        )

    def ticket_quality_report(self) -> None:
        """Run data quality tests on bronze and silver tickets."""
        self._report(
            catalog.TICKET_QUALITY,
            suites.TICKET_RULES,
            bronze_tickets=self._read(catalog.LANDED_TICKET_IDS),
            silver_tickets=self._read(catalog.TICKETS),
        )

    def gold_quality_report(self) -> None:
        """Run data quality tests on the three gold ticket tables."""
        self._report(
            catalog.GOLD_QUALITY,
            suites.GOLD_RULES,
            ticket_summary=self._read(catalog.TICKET_SUMMARY),
            daily_metrics=self._read(catalog.DAILY_METRICS),
            sla_performance=self._read(catalog.SLA_PERFORMANCE),
        )

    def _load_source(self, name: str) -> None:
        cutoff = self.run_time if self.back_dated else None
        load_source(self.warehouse, self.input_dir, name, SYNC_MODES[name], cutoff)

    def _pages(self, name: str) -> DataFrame:
        pages_df = read_raw(self.warehouse.spark, self.input_dir, name)
        return pages_df.limit(0) if self.back_dated else pages_df

    def _merge_landed(
        self,
        target: TableName,
        source: str,
        get_latest: Callable[[DataFrame], DataFrame],
    ) -> None:
        table = self.warehouse[target]
        if new_batch := self.warehouse[catalog.bronze(source)].unseen_by(table):
            new_df, label = new_batch
            table.merge_newer(get_latest(new_df), EXTRACTION_ORDER, label)

    def _read(self, table: TableName) -> DataFrame:
        return self.warehouse[table].read()

    def _report(self, table: TableName, suite: Suite, **models: DataFrame) -> None:
        label = format_run_name(self.run_time)
        if not self.warehouse[table].labelled(label):
            store_report(self.warehouse[table], models, suite, self.run_time, label)
