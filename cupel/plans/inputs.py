"""Input DataFrames for the named queries."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel import catalog
from cupel.bronze.views import user_view
from cupel.crm import deals
from cupel.desk import marts
from cupel.desk.tickets import get_latest_tickets, ticket_versions
from cupel.identity import staff, xref
from cupel.operators.sizing import materialize_if_expensive
from cupel.run_times import AS_OF
from cupel.sources.raw import find_tables, read_raw
from cupel.sources.tables import TableName, Warehouse
from cupel.workforce import roles
from cupel.workforce.issues import current_issues


class ModelInputs:
    """Reads a directory's raw tables and derives silver and gold models as an initial load would.

    The directory may also be a warehouse. Any model persisted there is then read directly, as of
    its last build, so reports can skip parsing and matching.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir
        self._stored = Warehouse(spark, data_dir)

    def raw(self, name: str) -> DataFrame:
        """Read a raw table."""
        read_source = partial(read_raw, self._spark, self._data_dir, name)
        return self._stored_or(catalog.bronze(name), read_source)

    def find(self, prefix: str) -> dict[str, Callable[[], DataFrame]]:
        """Return a reader for each raw table whose name starts with ``prefix``, declared or not."""
        paths = find_tables(self._spark, self._data_dir, prefix)
        readers = {
            name: partial(self._spark.read.parquet, path)
            for name, path in paths.items()
        }
        for table in catalog.list_stored_tables(self._stored):
            is_match = table.layer == "bronze" and table.name.startswith(prefix)
            if is_match and self._stored[table].exists():
                readers[table.name] = self._stored[table].read
        if not readers:
            raise FileNotFoundError(
                f"No table in {self._data_dir} starts with {prefix}"
            )
        return readers

    def users(self) -> DataFrame:
        """Return the bronze view of directory users."""
        return user_view(self.raw("raw_users"))

    def people(self) -> DataFrame:
        """Return the golden record, possibly without the manager columns, which require a join."""
        return self._stored_or(catalog.STAFF, self._people_of_bronze)

    def staff(self, run_time: datetime = AS_OF) -> DataFrame:
        """Return the full golden record."""
        return self._stored_or(
            catalog.STAFF, lambda: staff.build_golden_record(self.people(), run_time)
        )

    def staff_keys(self) -> DataFrame:
        """Return each person's email and ids, materialized if needed for reuse across jobs."""
        return materialize_if_expensive(
            self.people().select("email", "staff_id", "ms_graph_id")
        )

    def claimed_managers(self) -> DataFrame:
        """Return each person with the ``manager_id`` from their source directory row."""
        people_df = self.people()
        if "manager" not in people_df.columns:
            people_df = staff.get_source_accounts(people_df, self.users())
        return staff.with_cleaned_manager_id(people_df)

    def mappings(
        self, people_df: DataFrame, systems: Sequence[xref.SourceSystem]
    ) -> DataFrame:
        """Return the cross-reference from accounts in ``systems`` to ``people_df``."""
        xref_df = self._stored_or(
            catalog.XREF,
            lambda: xref.match_by_email(
                xref.get_current_accounts(self.raw, systems), people_df
            ),
        )
        return xref_df.filter(
            F.col("source_system").isin([system.name for system in systems])
        )

    def staff_lookups(
        self, systems: Sequence[xref.SourceSystem], run_time: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Return the staff dimension and the ``systems`` cross-reference, scanning users once."""
        if self._stored[catalog.STAFF].exists():
            people_df = staff_df = self.staff()
        else:
            people_df = materialize_if_expensive(self.people())
            staff_df = staff.build_golden_record(people_df, run_time)
        dim_staff_df = self._stored_or(
            catalog.DIM_STAFF, lambda: staff.build_staff_dimension(staff_df)
        )
        return dim_staff_df, self.mappings(people_df, systems)

    def tickets(self, *columns: str) -> DataFrame:
        """Return silver tickets with ``ticket_id`` and the given columns."""
        tickets_df = self._stored_or(
            catalog.TICKETS,
            lambda: get_latest_tickets(self.raw("raw_tickets"), columns),
        )
        return tickets_df.select("ticket_id", *columns)

    def stored_tickets(self, *columns: str) -> DataFrame:
        """Return ``tickets``, materialized if needed so that repeated reads do not reparse them."""
        return materialize_if_expensive(self.tickets(*columns))

    def ticket_versions(self, *columns: str) -> DataFrame:
        """Return all ingested ticket versions with ``ticket_id`` and the given columns."""
        return ticket_versions(self.raw("raw_tickets"), columns)

    def daily_metrics(self, as_of: datetime) -> DataFrame:
        """Return the ticket metrics for each calendar day."""
        return self._stored_or(
            catalog.DAILY_METRICS,
            lambda: marts.daily_metrics(
                self.tickets(*marts.DAILY_INPUT_COLUMNS), as_of
            ),
        )

    def sla_performance(self, as_of: datetime) -> DataFrame:
        """Return SLA compliance per period, group and category."""
        return self._stored_or(
            catalog.SLA_PERFORMANCE,
            lambda: marts.sla_performance(
                self.tickets(*marts.SLA_INPUT_COLUMNS), as_of
            ),
        )

    def deals(self) -> DataFrame:
        """Return the latest version of each deal."""
        return self._stored_or(
            catalog.CURRENT_DEALS, lambda: deals.current_deals(self.raw("raw_deals"))
        )

    def issues(self) -> DataFrame:
        """Return the latest version of each issue."""
        return self._stored_or(
            catalog.CURRENT_ISSUES, lambda: current_issues(self.raw("raw_issues"))
        )

    def sales_deals(self) -> DataFrame:
        """Return deals enriched with owner details."""

        def build() -> DataFrame:
            people_df = self.people()
            linked_df = deals.link_owners(
                self.deals(), self.mappings(people_df, [xref.CRM])
            )
            return deals.sales_deals(linked_df, people_df)

        return self._stored_or(catalog.SALES_DEALS, build)

    def roles(self) -> DataFrame:
        """Return the role assignments on current tickets, deals and issues."""
        return roles.all_roles(
            self.tickets(*roles.TICKET_INPUT_COLUMNS), self.deals(), self.issues()
        )

    def _people_of_bronze(self) -> DataFrame:
        return staff.deduplicate_internal_accounts(
            staff.directory_accounts(self.users())
        )

    def _stored_or(self, table: TableName, build: Callable[[], DataFrame]) -> DataFrame:
        return self._stored[table].read() if self._stored[table].exists() else build()
