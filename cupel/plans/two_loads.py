"""Run the incremental models in two loads: data ingested up to a cutoff, then all data."""

from datetime import datetime

from pyspark.sql import DataFrame

from cupel import catalog
from cupel.bronze.views import user_view
from cupel.desk.loads import merge_recent_tickets
from cupel.identity.loads import insert_directory_mappings, merge_new_staff
from cupel.plans.inputs import ModelInputs
from cupel.run_times import AS_OF, FIRST_LOAD
from cupel.sources.raw import filter_as_of
from cupel.sources.tables import Warehouse


def split_into_loads(
    raw_df: DataFrame, ingested_at_col: str
) -> list[tuple[DataFrame, datetime]]:
    """Return the input rows and the run time for each of the two loads."""
    return [
        (filter_as_of(raw_df, ingested_at_col, FIRST_LOAD), FIRST_LOAD),
        (raw_df, AS_OF),
    ]


def user_loads(warehouse: Warehouse, data_dir: str) -> list[tuple[DataFrame, datetime]]:
    """Return the two loads of raw directory users."""
    return split_into_loads(
        ModelInputs(warehouse.spark, data_dir).raw("raw_users"), "_airbyte_extracted_at"
    )


def ticket_loads(
    warehouse: Warehouse, data_dir: str
) -> list[tuple[DataFrame, datetime]]:
    """Return the two loads of raw tickets."""
    return split_into_loads(
        ModelInputs(warehouse.spark, data_dir).raw("raw_tickets"), "_airbyte_emitted_at"
    )


def build_merged_staff(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Merge both loads into the staff table and return its contents."""
    staff_table = warehouse[catalog.STAFF]
    for raw_users, run_time in user_loads(warehouse, data_dir):
        merge_new_staff(staff_table, user_view(raw_users), run_time)
    return staff_table.read()


def build_merged_staff_and_xref(
    warehouse: Warehouse, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Merge both staff loads, extending the cross-reference after each, and return both tables."""
    staff_table = warehouse[catalog.STAFF]
    xref_table = warehouse[catalog.STAFF_XREF]
    for raw_users, run_time in user_loads(warehouse, data_dir):
        merge_new_staff(staff_table, user_view(raw_users), run_time)
        insert_directory_mappings(xref_table, staff_table.read(), run_time)
    return staff_table.read(), xref_table.read()


def build_merged_tickets(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Merge both loads into the silver tickets table and return its contents."""
    tickets_table = warehouse[catalog.TICKETS]
    for raw_tickets, run_time in ticket_loads(warehouse, data_dir):
        merge_recent_tickets(tickets_table, raw_tickets, run_time)
    return tickets_table.read()
