"""Bronze ingestion of the input tables populated by external loaders."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel import catalog
from cupel.functions.times import timestamp_literal
from cupel.operators.merge import filter_new_keys
from cupel.operators.shapes import count_rows
from cupel.quality.audits import check_freshness
from cupel.sources.raw import (
    FETCH_TIME_COLUMNS,
    filter_as_of,
    list_raw_files,
    read_raw,
    read_raw_files,
)
from cupel.sources.tables import Table, Warehouse
from cupel.sources.versions import APPEND, REPLACE
from cupel.threads import run_concurrently

# Sync mode per input table: an append-only log of fetched rows, or a full snapshot each time.
SYNC_MODES = dict.fromkeys(FETCH_TIME_COLUMNS, APPEND) | {
    "erp_employees": REPLACE,
    "desk_groups": REPLACE,
}

# These tables are also loaded from API pages, so they have page_id and element_index columns.
_PAGE_FED_TABLES = (catalog.RAW_USERS.name, catalog.RAW_TICKETS.name)


def load_source(
    warehouse: Warehouse,
    input_dir: str,
    name: str,
    mode: str,
    until: datetime | None = None,
) -> DataFrame:
    """Load one input table into bronze and return the rows written.

    Append mode reads only files missing from the ledger (keyed by path, length and modification
    time) and inserts the rows whose id is not already stored. With ``until``, rows fetched after
    that time are deferred to a later run, which skips the loaded rows if the files are unchanged.
    """
    spark = warehouse.spark
    table = warehouse[catalog.bronze(name)]
    if mode == REPLACE:
        return table.replace(read_raw(spark, input_dir, name))
    ledger = warehouse[catalog.loaded_files_table(name)]
    input_files = list_raw_files(spark, input_dir, name)
    new_files = filter_new_keys(input_files, ledger.read_if_exists(), ledger.keys)
    if not ledger.exists():
        rows = read_raw(spark, input_dir, name)
    # Safe to collect: these paths are a subset of the file listing Spark already holds in memory.
    elif paths := [file.path for file in new_files.collect()]:
        rows = read_raw_files(spark, name, paths)
    else:
        return table.read().limit(0)
    if name in _PAGE_FED_TABLES:
        rows = rows.selectExpr(
            "*", "bigint(NULL) AS page_id", "int(NULL) AS element_index"
        )
    partial_files = warehouse[catalog.partial_files_table(name)]
    time_column = FETCH_TIME_COLUMNS.get(name)
    if watermark := _get_load_watermark(new_files, partial_files):
        rows = rows.filter(
            (F.col(time_column) > timestamp_literal(watermark)) | F.isnull(time_column)
        )
    if until is not None:
        written = table.insert_new(filter_as_of(rows, time_column, until))
        partial_files.replace(
            new_files.withColumn("loaded_until", timestamp_literal(until))
        )
        return written
    written = table.insert_new(rows)
    ledger.append(new_files)
    ledger.gather_appends()
    return written


def load_sources(
    warehouse: Warehouse,
    input_dir: str,
    run_time: datetime,
    modes: Mapping[str, str] = SYNC_MODES,
    until: datetime | None = None,
) -> DataFrame:
    """Load sources concurrently and report rows written, total row count and freshness for each."""
    load_tasks = (
        partial(load_source, warehouse, input_dir, *name_and_mode, until)
        for name_and_mode in modes.items()
    )
    written = dict(zip(modes, run_concurrently(warehouse.spark, *load_tasks)))
    stored = {name: warehouse[catalog.bronze(name)].read() for name in modes}
    report = count_rows(written, "table_name").withColumnRenamed(
        "row_count", "rows_written"
    )
    # Safe to broadcast: each of these DataFrames has one row per source.
    report = report.join(F.broadcast(count_rows(stored, "table_name")), "table_name")
    if fetch_times := {
        name: stored[name].select(FETCH_TIME_COLUMNS[name])
        for name in modes
        if name in FETCH_TIME_COLUMNS
    }:
        freshness = check_freshness(fetch_times, run_time).drop("age_hours")
        return report.join(F.broadcast(freshness), "table_name", "left")
    return report.selectExpr(
        "*", "NULL::timestamp_ntz AS newest_at", "NULL::string AS status"
    )


def _get_load_watermark(files: DataFrame, partial_files: Table) -> datetime | None:
    """Return the fetch time up to which all the files are loaded, or None if there is none."""
    if not partial_files.exists():
        return None
    watermarks = files.join(
        F.broadcast(partial_files.read()), partial_files.keys, "left"
    ).select("loaded_until")
    earliest = watermarks.orderBy(F.asc_nulls_first("loaded_until")).first()
    return earliest.loaded_until if earliest else None
