"""Tests that compare approximate aggregations with exact results."""

import math

import pytest

from cupel.definitions import get_definition_sql
from cupel.desk import queries as desk
from cupel.quality import queries as quality
from tests.support import connect_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, definition_name, query):
    """Run ``query`` in DuckDB with the named SQL definition available as the CTE ``given``."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH given AS ({get_definition_sql(definition_name)}) {query}")
        .fetchall()
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_field_cardinality(spark, data_dir):
    query = (
        "SELECT column_name, count(cell), count(DISTINCT cell) FROM given GROUP BY ALL"
    )
    exact = sorted(run_exact_query(data_dir, "bronze_ticket_cells", query))
    estimated = sorted(
        map(tuple, quality.approx_field_cardinality(spark, data_dir).collect())
    )
    assert estimated == [
        (name, non_null, approx_count(distinct)) for name, non_null, distinct in exact
    ]


def test_approx_frequent_values(spark, data_dir):
    estimated = {
        row[:2]: row
        for row in quality.approx_frequent_values(spark, data_dir).collect()
    }
    query = """
        SELECT column_name, cell, count(*), sum(count(*)) OVER (PARTITION BY column_name)
        FROM given
        WHERE cell IS NOT NULL AND column_name IN (
            'requester_id', 'responder_id', 'group_id', 'department_id', 'sub_category', 'subject'
        )
        GROUP BY column_name, cell
    """
    for field, value, count, total in run_exact_query(
        data_dir, "bronze_ticket_cells", query
    ):
        if row := estimated.pop((field, value), None):
            assert count >= 0.005 * total
            assert row[2:] == (pytest.approx(count, abs=0.005 * total), total)
        else:
            assert count < 0.01 * total
    assert not estimated


def test_approx_monthly_requesters(spark, data_dir):
    query = """
        SELECT date_trunc('month', created_at)::DATE AS month, list(requester_id)
        FROM given WHERE created_at IS NOT NULL GROUP BY month ORDER BY month
    """
    expected, cumulative_ids = [], set()
    for month, requesters in run_exact_query(data_dir, "silver_tickets", query):
        monthly_ids = set(requesters) - {None}
        cumulative_ids |= monthly_ids
        expected.append(
            (
                month,
                len(requesters),
                approx_count(len(monthly_ids)),
                approx_count(len(cumulative_ids)),
            )
        )
    assert (
        sorted(map(tuple, desk.approx_monthly_requesters(spark, data_dir).collect()))
        == expected
    )


def test_approx_resolution_percentiles(spark, data_dir):
    query = """
        SELECT priority_label, category, list(micros / 1e6 / 3600 ORDER BY micros)
        FROM given WHERE is_finished AND micros IS NOT NULL GROUP BY ALL
    """
    exact = {
        row[:2]: row[2] for row in run_exact_query(data_dir, "judged_tickets", query)
    }
    estimated = desk.approx_resolution_percentiles(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        hours = exact[row[:2]]
        assert row.ticket_count == len(hours)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.01) * len(hours)), 1)
            max_rank = min(math.ceil((quantile + 0.01) * len(hours)), len(hours))
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]
