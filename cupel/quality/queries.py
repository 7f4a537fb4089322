"""Named queries that test, audit and profile the data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel import catalog
from cupel.bronze.views import TICKET_KEYS, TICKET_TEXT_COLUMNS, ticket_view
from cupel.crm.contacts import CONTACT_KEYS
from cupel.desk import marts, terms
from cupel.desk.dashboards import OVERALL_FILTER
from cupel.desk.tickets import TICKET_COLUMNS, with_loaded_at, find_schema_violations
from cupel.identity import staff
from cupel.operators.shapes import union_all
from cupel.operators.sizing import materialize_if_expensive
from cupel.plans import two_loads
from cupel.plans.inputs import ModelInputs
from cupel.quality import audits, profiles, suites
from cupel.quality.rules import Suite, get_required_columns, failing_rows, store_report
from cupel.run_times import AS_OF
from cupel.sources.csv_export import export_csv
from cupel.sources.raw import FETCH_TIME_COLUMNS
from cupel.sources.tables import Warehouse
from cupel.threads import run_concurrently


def staff_quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: Suite = suites.STAFF_RULES,
) -> DataFrame:
    """Validate bronze users, merged staff and the staff cross-reference, and store the results."""
    merged_staff, xref = two_loads.build_merged_staff_and_xref(
        Warehouse(spark), data_dir
    )
    models = {
        "bronze_users": ModelInputs(spark, data_dir).users(),
        "staff": merged_staff,
        "xref": xref,
    }
    table = Warehouse(spark, warehouse_dir)[catalog.STAFF_QUALITY]
    return store_report(table, models, rules, AS_OF)


def ticket_quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: Suite = suites.TICKET_RULES,
) -> DataFrame:
    """Validate bronze and silver tickets and store the results."""
    inputs = ModelInputs(spark, data_dir)
    required_columns = get_required_columns(
        [rule for model_rules in rules.values() for rule in model_rules]
    )
    bronze_columns = [name for name in TICKET_TEXT_COLUMNS if name in required_columns]
    silver_columns = [name for name in TICKET_COLUMNS if name in required_columns]
    models = {
        "bronze_tickets": ticket_view(inputs.raw("raw_tickets"), bronze_columns),
        "silver_tickets": with_loaded_at(inputs.tickets(*silver_columns), AS_OF),
    }
    table = Warehouse(spark, warehouse_dir)[catalog.TICKET_QUALITY]
    return store_report(table, models, rules, AS_OF)


def gold_quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: Suite = suites.GOLD_RULES,
) -> DataFrame:
    """Validate the three gold ticket tables and store the results."""
    models = _gold_models(
        ModelInputs(spark, data_dir).stored_tickets(*marts.SUMMARY_INPUT_COLUMNS)
    )
    table = Warehouse(spark, warehouse_dir)[catalog.GOLD_QUALITY]
    return store_report(table, models, rules, AS_OF)


def ticket_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with a missing required value or an unknown code, for manual correction."""
    rules = suites.FIXABLE_TICKET_RULES
    tickets = ModelInputs(spark, data_dir).tickets(*get_required_columns(rules))
    failures = failing_rows(tickets, "ticket_id", rules)
    return failures.selectExpr(
        "ticket_id", "column_name", "rule", "int(value) AS bad_code"
    )


def ticket_time_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested ticket versions with future or out-of-order timestamps."""
    versions = ModelInputs(spark, data_dir).ticket_versions(
        "created_at", "updated_at", "due_by"
    )
    return audits.find_invalid_timestamps(versions)


def ticket_cast_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine raw tickets that do not match the silver schema and return their violations."""
    quarantine = Warehouse(spark, warehouse_dir)[catalog.QUARANTINED_TICKETS]
    quarantine.insert_new(
        find_schema_violations(ModelInputs(spark, data_dir).raw("raw_tickets"))
    )
    return quarantine.read().select("_airbyte_ab_id", F.inline("violations"))


def staff_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report golden record values that exceed their column's declared length."""
    people = ModelInputs(spark, data_dir).people()
    return audits.find_length_violations(
        people, "ms_graph_id", suites.STAFF_MAX_LENGTHS
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requesters, agents, groups and managers that are referenced but do not exist."""
    inputs = ModelInputs(spark, data_dir)
    return audits.find_orphan_keys(
        inputs.tickets("requester_id", "responder_id", "group_id"),
        inputs.raw("raw_desk_users"),
        inputs.raw("desk_groups"),
        inputs.claimed_managers(),
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, priority and source codes that have no label yet."""
    columns = (
        f"{field}_{suffix}"
        for field in audits.CODED_FIELDS
        for suffix in ("code", "label")
    )
    return audits.count_unlabelled_codes(ModelInputs(spark, data_dir).tickets(*columns))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the age of the latest data in each raw table and whether it is stale."""
    inputs = ModelInputs(spark, data_dir)
    load_times = {
        name: inputs.raw(name).select(time_col)
        for name, time_col in FETCH_TIME_COLUMNS.items()
    }
    return audits.check_freshness(load_times, as_of)


def date_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report missing days in the daily metrics, ticket creation dates and sync dates."""
    inputs = ModelInputs(spark, data_dir)
    daily_metrics = materialize_if_expensive(inputs.daily_metrics(as_of))
    series = {
        "metric_days": daily_metrics.select("metric_date"),
        "creation_days": daily_metrics.filter("tickets_created > 0").select(
            "metric_date"
        ),
        "sync_days": inputs.raw("raw_tickets").select("_airbyte_emitted_at"),
    }
    return audits.check_date_coverage(series, as_of)


def sla_report_extent(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the SLA report's size, periods and percentage ranges as a post-build check."""
    return audits.summarize_sla_report(
        ModelInputs(spark, data_dir).sla_performance(as_of)
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between layers to detect dropped or duplicated tickets and staff."""
    inputs = ModelInputs(spark, data_dir)
    tickets, (merged_staff, xref) = run_concurrently(
        spark,
        lambda: inputs.stored_tickets(*marts.SUMMARY_INPUT_COLUMNS),
        lambda: two_loads.build_merged_staff_and_xref(Warehouse(spark), data_dir),
    )
    gold = _gold_models(tickets)
    users = inputs.users()
    bronze_ids = _bronze_tickets(spark, data_dir, ["ticket_id"]).dropna().distinct()
    monthly_sla = gold["sla_performance"].filter(
        f"period_type = 'monthly' AND {OVERALL_FILTER}"
    )
    accounts = staff.directory_accounts(users)
    staff_and_excluded = _ones_column(
        staff.deduplicate_internal_accounts(accounts)
    ).union(_ones_column(staff.find_excluded_accounts(accounts)))
    return audits.reconcile(
        {
            "bronze_to_silver": (_ones_column(bronze_ids), _ones_column(tickets)),
            "silver_to_summary": (
                _ones_column(tickets),
                _ones_column(gold["ticket_summary"]),
            ),
            "silver_to_daily": (
                _ones_column(tickets),
                gold["daily_metrics"].select("tickets_created"),
            ),
            "silver_to_sla": (
                _ones_column(tickets.filter(terms.is_finished())),
                monthly_sla.select("total_tickets"),
            ),
            "users_to_staff": (
                _ones_column(users.select(F.trim("user_id")).distinct()),
                staff_and_excluded,
            ),
            "staff_to_xref": (_ones_column(merged_staff), _ones_column(xref)),
        }
    )


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the incrementally merged ticket and staff tables differ from a full rebuild."""
    inputs = ModelInputs(spark, data_dir)
    warehouse = Warehouse(spark)
    merged_tickets, merged_staff = run_concurrently(
        spark,
        lambda: two_loads.build_merged_tickets(warehouse, data_dir),
        lambda: two_loads.build_merged_staff(warehouse, data_dir),
    )
    rebuilt_tickets = inputs.tickets(*TICKET_COLUMNS)
    rebuilt_staff = inputs.staff()
    excluded_columns = (
        "ms_graph_id",
        "staff_id",
        "manager_staff_id",
        "_source_updated_at",
    )
    compared_columns = [
        name for name in staff.STAFF_COLUMNS if name not in excluded_columns
    ]
    return union_all(
        [
            audits.drift(
                merged_tickets, rebuilt_tickets, "ticket", "ticket_id", TICKET_COLUMNS
            ),
            audits.drift(
                merged_staff, rebuilt_staff, "staff", "ms_graph_id", compared_columns
            ),
        ]
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently duplicated ticket IDs in bronze."""
    return profiles.top_duplicate_keys(
        _bronze_tickets(spark, data_dir, ["ticket_id"]), "ticket_id"
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each ticket field in bronze."""
    return profiles.completeness_counts(
        _bronze_tickets(spark, data_dir, TICKET_TEXT_COLUMNS)
    )


def profile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest value of each ticket timestamp in bronze."""
    timestamp_columns = ["created_at", "updated_at", "due_by", "fr_due_by"]
    return profiles.time_ranges(_bronze_tickets(spark, data_dir, timestamp_columns))


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value distribution of each coded ticket field in bronze."""
    coded_fields = [*audits.CODED_FIELDS, "type"]
    return profiles.value_counts(_bronze_tickets(spark, data_dir, coded_fields))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each ticket field in bronze."""
    return profiles.estimate_cardinalities(
        _bronze_tickets(spark, data_dir, TICKET_TEXT_COLUMNS)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in high-cardinality ticket fields, such as a high-volume requester."""
    fields = (
        "requester_id responder_id group_id department_id sub_category subject".split()
    )
    return profiles.frequent_values(_bronze_tickets(spark, data_dir, fields))


def payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys in raw tickets and contacts, to detect fields that no model reads."""
    inputs, key_dfs = ModelInputs(spark, data_dir), []
    for table, modelled_keys in (
        ("raw_tickets", TICKET_KEYS),
        ("raw_contacts", CONTACT_KEYS),
    ):
        keys_df = profiles.payload_keys(
            inputs.raw(table), FETCH_TIME_COLUMNS[table], modelled_keys
        )
        key_dfs.append(keys_df.select(F.lit(table).alias("table_name"), "*"))
    return union_all(key_dfs)


def bronze_column_dictionary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "raw_",
) -> DataFrame:
    """Export to CSV and return the data dictionary of tables whose name starts with ``prefix``."""
    readers = ModelInputs(spark, data_dir).find(prefix)
    tables = dict(zip(readers, run_concurrently(spark, *readers.values())))
    dictionary_df = materialize_if_expensive(profiles.column_dictionary(tables))
    # There is only one row per column, so the output always fits in a single sorted file.
    sorted_df = dictionary_df.coalesce(1).sortWithinPartitions(
        "table_name", "ordinal_position"
    )
    return export_csv(
        sorted_df, Warehouse(spark, warehouse_dir).path("exports", "column_dictionary")
    )


def _bronze_tickets(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return ticket_view(ModelInputs(spark, data_dir).raw("raw_tickets"), columns).select(
        *columns
    )


def _gold_models(tickets: DataFrame) -> dict[str, DataFrame]:
    return {
        "ticket_summary": marts.ticket_summary(tickets, AS_OF),
        "daily_metrics": marts.daily_metrics(tickets, AS_OF),
        "sla_performance": marts.sla_performance(tickets, AS_OF),
    }


def _ones_column(df: DataFrame) -> DataFrame:
    """Return a single column of ones, which sums to the row count."""
    return df.select(F.lit(1))
