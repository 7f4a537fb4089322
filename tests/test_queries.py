"""Tests that compare named queries with their reference SQL on sample, edge-case and empty data."""

import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from cupel.definitions import list_definitions
from cupel.named import named_queries
from tests.support import assert_same_rows, run_reference_sql

QUERIES = named_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in list_definitions()]

# These queries return JSON payloads whose whitespace and escaping may differ from the source page.
QUERIES_WITH_RESERIALIZED_PAYLOADS = {"sync_tickets_incremental", "stream_land_tickets"}


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the selected cases to a thread pool, since one query on small tables leaves cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def normalize_payloads(table: pa.Table) -> pa.Table:
    payloads = [
        json.dumps(json.loads(text)) for text in table["_airbyte_data"].to_pylist()
    ]
    column_index = table.column_names.index("_airbyte_data")
    return table.set_column(
        column_index, "_airbyte_data", pa.array(payloads, pa.string())
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, name, tables):
    actual = results[name, tables].result()
    expected = run_reference_sql(request.getfixturevalue(tables), name)
    if name in QUERIES_WITH_RESERIALIZED_PAYLOADS:
        actual = normalize_payloads(actual)
        expected = normalize_payloads(expected)
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or tables == "empty_dir"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_query_without_reference_sql_runs_successfully(results, name, tables):
    assert results[name, tables].result().num_rows > 0 or tables == "empty_dir"
