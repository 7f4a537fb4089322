"""Named queries that run end-to-end builds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.text import to_string_array
from cupel.operators.shapes import create_literal_df, union_all
from cupel.plans.daily import count_rows_per_person, run_daily_build
from cupel.plans.gated import (
    ModelOutcome,
    run_gated_staff_build,
    run_gated_ticket_build,
)
from cupel.plans.reports import refresh_reports
from cupel.plans.two_loads import ticket_loads, user_loads
from cupel.quality.rules import downgrade_to_warnings
from cupel.quality.suites import TICKET_GATES
from cupel.run_times import DAILY_RUN, FIRST_LOAD
from cupel.sources.tables import Warehouse


def daily_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DAILY_RUN,
) -> DataFrame:
    """Ingest new pages, build and test silver and gold, and return each table's row count."""
    return run_daily_build(spark, data_dir, warehouse_dir, run_time)


def daily_build_next_day(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a backdated build, then a high-water-mark build, and count rows per table and person.

    Former staff and mappings that no longer match are retained; ``stale_mappings`` lists the latter.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_daily_build(spark, data_dir, warehouse.root, FIRST_LOAD, back_dated=True)
    run_daily_build(spark, data_dir, warehouse.root, DAILY_RUN, by_marks=True)
    return count_rows_per_person(warehouse)


def warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DAILY_RUN,
) -> DataFrame:
    """Run the daily build, refresh the report tables, and return their rows as string arrays."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_daily_build(spark, data_dir, warehouse.root, run_time)
    return union_all(
        df.select(
            F.lit(name).alias("report"),
            to_string_array(df.schema, places=1).alias("cells"),
        )
        for name, df in refresh_reports(warehouse, run_time).items()
    )


def staff_build_gated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the gated staff build twice on one warehouse and report whether each model passes."""
    warehouse = Warehouse(spark, warehouse_dir)
    runs = [
        run_gated_staff_build(warehouse, *load)
        for load in user_loads(warehouse, data_dir)
    ]
    status_expr = "if(status = 'warn', 'pass', status) AS status"
    return _outcomes(spark, runs, status_expr, "errors AS failed_rules")


def ticket_build_gated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the gated ticket build twice and return each model's outcome.

    In the first run, the silver rules are downgraded to warnings.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    first_load, second_load = ticket_loads(warehouse, data_dir)
    runs = [
        run_gated_ticket_build(
            warehouse,
            *first_load,
            downgrade_to_warnings(TICKET_GATES, "silver_tickets")
        ),
        run_gated_ticket_build(warehouse, *second_load),
    ]
    return _outcomes(spark, runs, "status", "errors + warnings AS failed_rules")


def _outcomes(
    spark: SparkSession, runs: list[list[ModelOutcome]], *result_exprs: str
) -> DataFrame:
    rows = [
        (run_no, *outcome)
        for run_no, run in enumerate(runs, start=1)
        for outcome in run
    ]
    schema = "run_no int, model string, status string, errors int, warnings int, row_count bigint"
    return create_literal_df(spark, rows, schema).selectExpr(
        "run_no", "model", *result_exprs, "row_count"
    )
