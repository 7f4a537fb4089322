"""Tests for data quality rules on seeded violations and for audit boundary conditions."""

import csv
from pathlib import Path

from cupel import catalog
from cupel.operators.shapes import create_literal_df
from cupel.quality import audits, queries
from cupel.quality.rules import (
    WARN,
    AcceptedValues,
    InRange,
    NotNull,
    Relationship,
    Satisfies,
    Unique,
    quality_report,
)
from tests.builders import at
from tests.support import collect_by_key, connect_duckdb, collect_sorted_rows


def test_failure_count_and_status_per_rule_type(spark):
    data = [
        ("a", 1),
        ("a", 1),
        ("a", 7),
        ("b", -1),
        ("c", None),
        (None, None),
        (None, None),
    ]
    models = {
        "child": create_literal_df(spark, data, "code string, n int"),
        "parent": create_literal_df(spark, [("b",), ("b",), (None,)], "id string"),
    }
    expected = {
        NotNull("code"): (2, "error"),
        Unique("code"): (1, "error"),
        Unique("pair", together=("code", "n")): (2, "error"),
        AcceptedValues("code", ("b",), severity=WARN): (2, "warn"),
        AcceptedValues("n", (-1, 1, 7)): (0, "pass"),
        InRange("n", 0, 1): (2, "error"),
        Satisfies("n", "n != 1"): (2, "error"),
        Relationship("code", parent="parent", key="id"): (4, "error"),
    }
    report_df = quality_report(models, {"child": list(expected)})
    assert collect_sorted_rows(
        report_df, "column_name", "rule", "failures", "status"
    ) == sorted((rule.column, rule.name, *result) for rule, result in expected.items())


def test_quality_report_uses_custom_rules_and_is_saved(spark, awkward_dir, warehouse):
    rules = {"silver_tickets": [NotNull("category", severity=WARN)]}
    queries.ticket_quality_report(spark, awkward_dir, warehouse.root, rules)
    stored_df = warehouse[catalog.TICKET_QUALITY].read()
    assert collect_sorted_rows(stored_df, "column_name", "status") == [
        ("category", "warn")
    ]


def test_freshness_check_uses_unrounded_age(spark):
    timestamps_by_table = {
        "at_36_hours": ["2025-01-02T12:00"],
        "just_over_36": ["2025-01-02T11:59:59"],
        "at_72_hours": ["2025-01-01", "2024-01-01"],
        "just_over_72": ["2024-12-31T23:59:59"],
        "empty": [],
    }
    load_times = {
        name: create_literal_df(
            spark, [(at(ts),) for ts in timestamps], "time timestamp_ntz"
        )
        for name, timestamps in timestamps_by_table.items()
    }
    statuses = collect_by_key(
        audits.check_freshness(load_times, at("2025-01-04")), "table_name", "status"
    )
    assert statuses == dict(
        zip(timestamps_by_table, ["pass", "warn", "warn", "error", "error"])
    )


def test_row_with_multiple_violations_is_quarantined_once(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        violations_df = queries.ticket_cast_violations(
            spark, awkward_dir, warehouse.root
        )
    quarantined = collect_sorted_rows(
        warehouse[catalog.QUARANTINED_TICKETS].read(), "_airbyte_ab_id"
    )
    assert quarantined == sorted(
        set(collect_sorted_rows(violations_df, "_airbyte_ab_id"))
    )
    assert len(quarantined) < violations_df.count()


def test_column_dictionary_matches_per_column_statistics(spark, awkward_dir, warehouse):
    entries = queries.bronze_column_dictionary(
        spark, awkward_dir, warehouse.root
    ).collect()
    conn = connect_duckdb(awkward_dir)
    for entry in entries:
        table = conn.table(entry.table_name).to_arrow_table()
        non_null_values = [
            value for value in table[entry.column_name].to_pylist() if value is not None
        ]
        max_length = (
            max(map(len, non_null_values), default=None)
            if entry.data_type == "string"
            else None
        )
        assert table.column_names[entry.ordinal_position - 1] == entry.column_name
        assert entry[-3:] == (table.num_rows, len(non_null_values), max_length)

    column_types = {entry[3:6] for entry in entries}
    non_decimal_types = {
        (name, None, None) for name in "string boolean date timestamp_ntz array".split()
    }
    assert column_types == non_decimal_types | {("decimal", 18, 2)}
    assert len({entry.table_name for entry in entries}) == 8
    (csv_path,) = Path(warehouse.root).rglob("*.csv")
    _, *csv_rows = csv.reader(csv_path.read_text(encoding="utf-8").splitlines())
    exported_keys = [(row[0], int(row[2])) for row in csv_rows]
    assert exported_keys == sorted(
        (entry.table_name, entry.ordinal_position) for entry in entries
    )
