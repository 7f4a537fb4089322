"""Audits that report the details of data quality issues; rule suites only count failures."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.casts import UNKNOWN
from cupel.functions.times import (
    SECONDS_PER_HOUR,
    date_literal,
    rounded_hours,
    seconds_between,
    timestamp_literal,
)
from cupel.operators.shapes import create_literal_df, explode_records, record, union_all
from cupel.quality.rules import ERROR, PASS, WARN, find_orphans

WARN_AFTER_HOURS = 36
ERROR_AFTER_HOURS = 72

CODED_FIELDS = ("status", "priority", "source")

# Ticket timestamp rules: (checked column, operator that signals a violation, limit column).
_TIME_RULES = {
    "created_in_future": ("created_at", ">", "_airbyte_emitted_at"),
    "updated_in_future": ("updated_at", ">", "_airbyte_emitted_at"),
    "updated_before_created": ("updated_at", "<", "created_at"),
    "due_before_created": ("due_by", "<", "created_at"),
}


def find_invalid_timestamps(versions: DataFrame) -> DataFrame:
    """Return ingested ticket versions with future or out-of-order timestamps."""
    rule_results = (
        record(
            rule=F.lit(rule),
            checked_time=checked_col,
            limit_time=limit_col,
            is_broken=F.expr(f"{checked_col} {operator} {limit_col}"),
        )
        for rule, (checked_col, operator, limit_col) in _TIME_RULES.items()
    )
    return (
        versions.select("_airbyte_ab_id", "ticket_id", explode_records(rule_results))
        .filter("is_broken")
        .select("_airbyte_ab_id", "rule", "ticket_id", "checked_time", "limit_time")
    )


def find_length_violations(
    df: DataFrame, key: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return one row per value that exceeds its column's maximum length in characters."""
    lengths = (
        record(
            column_name=F.lit(name),
            actual_length=F.length(name),
            max_length=F.lit(limit),
        )
        for name, limit in max_lengths.items()
    )
    return df.select(key, explode_records(lengths)).filter("actual_length > max_length")


def count_unlabelled_codes(tickets: DataFrame) -> DataFrame:
    """Count tickets per code that has no label. Unparseable codes are reported as null."""
    codes = (
        record(field=F.lit(name), code=f"{name}_code", label=f"{name}_label")
        for name in CODED_FIELDS
    )
    return (
        tickets.select(explode_records(codes))
        .filter(F.col("label") == UNKNOWN)
        .groupBy("field", F.expr("string(code) AS code"))
        .agg(F.count("*").alias("cnt"))
    )


def find_orphan_keys(
    tickets: DataFrame, desk_users: DataFrame, desk_groups: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return requester, agent, group and manager (``manager_id``) keys with no parent row."""

    def unpivot_keys(df: DataFrame, **relations: str) -> DataFrame:
        key_structs = (
            record(relation=F.lit(relation), missing_id=F.expr(f"string({column})"))
            for relation, column in relations.items()
        )
        return df.select(explode_records(key_structs))

    child_keys = [
        unpivot_keys(
            tickets,
            ticket_requester="requester_id",
            ticket_agent="responder_id",
            ticket_group="group_id",
        ),
        unpivot_keys(staff, staff_manager="manager_id"),
    ]
    parent_keys = [
        unpivot_keys(
            desk_users, ticket_requester="account_id", ticket_agent="account_id"
        ),
        unpivot_keys(desk_groups, ticket_group="group_id"),
        unpivot_keys(staff, staff_manager="ms_graph_id"),
    ]
    return find_orphans(union_all(child_keys), union_all(parent_keys))


def check_freshness(load_times: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Report the age of each table's latest row and its freshness status.

    ``load_times`` maps each table name to a single-column DataFrame of load timestamps.
    """
    by_table = _stack_columns(load_times, "table_name").groupBy("table_name")
    age_seconds = seconds_between(F.max("value"), timestamp_literal(as_of))
    status = (
        F.when(age_seconds <= WARN_AFTER_HOURS * SECONDS_PER_HOUR, PASS)
        .when(age_seconds <= ERROR_AFTER_HOURS * SECONDS_PER_HOUR, WARN)
        .otherwise(ERROR)
    )
    return by_table.agg(
        F.max("value").alias("newest_at"),
        rounded_hours(age_seconds).alias("age_hours"),
        status.alias("status"),
    )


def check_date_coverage(series: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Report the date range and missing days of each series, ignoring dates after ``as_of``.

    ``series`` maps each series name to a single-column DataFrame.
    """
    day = F.to_date("value")
    days_df = _stack_columns(series, "series").select(
        "series", F.when(day <= date_literal(as_of), day).alias("day")
    )
    previous_day = F.lag("day").over(Window.partitionBy("series").orderBy("day"))
    expected_days = F.zeroifnull(F.datediff(F.max("day"), F.min("day")) + 1).cast(
        "bigint"
    )
    return (
        days_df.distinct()
        .withColumn("gap", F.datediff("day", previous_day) - 1)
        .groupBy("series")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            expected_days.alias("expected_days"),
            F.count("day").alias("actual_days"),
            (expected_days - F.count("day")).alias("missing_days"),
            F.zeroifnull(F.max("gap")).cast("bigint").alias("longest_gap"),
        )
    )


def summarize_sla_report(sla_df: DataFrame) -> DataFrame:
    """Return the row count, period range and min/max SLA percentages per period type."""
    return sla_df.groupBy("period_type").agg(
        F.count("*").alias("report_rows"),
        F.min("period_start").alias("first_period"),
        F.max("period_start").alias("last_period"),
        *(
            F.expr(f"{agg_func}({column}) AS {agg_func}_{column}")
            for column in ("resolution_sla_pct", "first_response_sla_pct")
            for agg_func in ("min", "max")
        ),
    )


def reconcile(checks: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compare expected and actual counts per check, each summed from a single-column DataFrame."""
    check_dfs = []
    for name, (expected, actual) in checks.items():
        counts_df = union_all([expected.toDF("expected"), actual.toDF("actual")])
        check_dfs.append(counts_df.withColumn("check_name", F.lit(name)))
    names_df = create_literal_df(
        check_dfs[0].sparkSession, [(name,) for name in checks], "check_name string"
    )
    return (
        union_all([names_df, *check_dfs])
        .groupBy("check_name")
        .agg(
            F.zeroifnull(F.sum("expected")).alias("expected_count"),
            F.zeroifnull(F.sum("actual")).alias("actual_count"),
        )
        .withColumn("difference", F.expr("actual_count - expected_count"))
        .withColumn("is_match", F.expr("difference = 0"))
    )


def drift(
    merged_df: DataFrame,
    rebuilt_df: DataFrame,
    entity: str,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return keys that are missing, extra or changed in a merged table versus a full rebuild."""
    left = merged_df.select(key, F.struct(*columns).alias("merged"))
    right = rebuilt_df.select(key, F.struct(*columns).alias("rebuilt"))
    changed_columns = (
        F.expr(
            f"if(drift = 'changed' AND NOT merged.{name} <=> rebuilt.{name}, '{name}', NULL)"
        )
        for name in sorted(columns)
    )
    drift_type = (
        F.when(F.isnull("merged"), "missing")
        .when(F.isnull("rebuilt"), "extra")
        .otherwise("changed")
    )
    return (
        left.join(right, key, "full")
        .filter("NOT merged <=> rebuilt")
        .withColumn("drift", drift_type)
        .select(
            F.lit(entity).alias("entity"),
            F.expr(f"string({key}) AS entity_id"),
            "drift",
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        )
    )


def _stack_columns(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union single-column DataFrames into ``value``, with each one's name in ``label_col``.

    A null row is added per name so that empty DataFrames still appear in the result.
    """
    spark = next(iter(dfs.values())).sparkSession
    names_df = create_literal_df(
        spark, [(name,) for name in dfs], f"{label_col} string"
    )
    value_dfs = (
        df.toDF("value").withColumn(label_col, F.lit(name)) for name, df in dfs.items()
    )
    return union_all([names_df, *value_dfs])
