"""Tests for query plan properties that matter only at scale."""

from pathlib import Path

import pytest

from cupel import session
from cupel.named import named_queries
from cupel.operators.joins import join_dimension, join_dimensions
from cupel.operators.sizing import materialize_if_expensive
from cupel.plans.two_loads import split_into_loads
from cupel.session import INITIAL_PARTITIONS, size_shuffles
from cupel.sources.raw import read_raw
from cupel.sources.scratch import CHECKPOINT_DIR_CONF
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_reference_sql

QUERIES = named_queries()


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    """
    bronze_tickets kpi_cards open_breakdown volume_trend sla_trend worst_sla backlog_historical
    ticket_status_history backlog_snapshots_by_group time_to_first_response ticket_test_failures
    staff_activity mapping_gaps profile_nulls approx_field_cardinality
    """.split(),
)
def test_plan_parses_json_once_and_avoids_slow_operators(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert not any(
        operator in plan for operator in ("Python", "CartesianProduct", "NestedLoop")
    )


def test_versions_are_deduplicated_before_shuffle(spark, sample_dir, plan_of):
    pre_shuffle_plan = plan_of(QUERIES["top_categories"](spark, sample_dir)).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "description" not in pre_shuffle_plan


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    (first_load_df, _), _ = split_into_loads(
        read_raw(spark, sample_dir, "raw_users"), "_airbyte_extracted_at"
    )
    assert "LessThanOrEqual(_airbyte_extracted_at" in plan_of(first_load_df)
    assert "identities" not in plan_of(
        QUERIES["service_account_flags"](spark, sample_dir)
    )


def test_raw_payloads_are_never_shuffled(spark, large_dir, plan_of):
    assert "Exchange" not in plan_of(QUERIES["bronze_tickets"](spark, large_dir))


def test_status_history_uses_three_shuffles(spark, sample_dir, plan_of):
    assert (
        plan_of(QUERIES["ticket_status_history"](spark, sample_dir)).count("Exchange")
        == 3
    )


def test_dimension_joins_share_fact_and_count_checkpoints(spark, settings):
    settings(LARGE_DATA_CONF)
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    fact_df = (
        spark.range(300)
        .distinct()
        .selectExpr("id % 2 a", "nullif(id % 3, 0) b", "id c")
    )
    dimensions = [
        (spark.range(9).selectExpr(f"id AS {key}", f"-id AS {key}2"), [key])
        for key in "abc"
    ]
    existing_checkpoints = set(checkpoint_dir.iterdir())
    joined_df = join_dimensions(fact_df, dimensions)
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 2
    for dim_df, join_keys in dimensions:
        fact_df = fact_df.join(dim_df, join_keys, "left")
    assert_same_rows(joined_df, fact_df)


def test_medium_sized_join_uses_aqe_skew_handling(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    fact_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key"
    )
    joined_df = join_dimension(
        fact_df, spark.range(1000).selectExpr("id AS key", "1 AS one"), ["key"]
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_shuffle_partitions_scale_with_input_unless_configured(spark, settings):
    settings({INITIAL_PARTITIONS: "7"})
    size_shuffles(spark, 1024**4)
    assert spark.conf.get(INITIAL_PARTITIONS) == "7"
    spark.conf.unset(INITIAL_PARTITIONS)
    size_shuffles(spark, 1024**2)
    assert spark.conf.get(INITIAL_PARTITIONS, None) is None
    size_shuffles(spark, 1024**4)
    assert spark.conf.get(INITIAL_PARTITIONS) == "8192"


def test_shuffle_partitions_are_sized_for_largest_table_read(
    spark, sample_dir, settings, monkeypatch
):
    settings({INITIAL_PARTITIONS: "1"})
    spark.conf.unset(INITIAL_PARTITIONS)
    monkeypatch.setattr(session, "_INPUT_BYTES_PER_PARTITION", 1000)
    for name in ("raw_deals", "raw_tickets", "raw_users"):
        read_raw(spark, sample_dir, name)
    largest_table_bytes = Path(sample_dir, "raw_tickets.parquet").stat().st_size
    assert int(spark.conf.get(INITIAL_PARTITIONS)) == largest_table_bytes // 1000


def test_only_expensive_dataframes_are_materialized(spark, sample_dir):
    deals_df = (
        read_raw(spark, sample_dir, "raw_deals").filter("amount > 0").select("stage")
    )
    assert materialize_if_expensive(deals_df) is deals_df
    assert (
        materialize_if_expensive(deals_df.distinct()).inputFiles()
        != deals_df.inputFiles()
    )


@pytest.mark.parametrize(
    "name",
    """
    support_tickets silver_issues staff_exclusions staff_incremental_merge ticket_features
    manager_rollup identity_clusters
    """.split(),
)
def test_salting_does_not_change_results(spark, awkward_dir, settings, name):
    settings(LARGE_DATA_CONF)
    expected = run_reference_sql(awkward_dir, name)
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)
