"""Tests for versioned tables, CSV exports and scratch storage."""

import csv
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from cupel.operators.shapes import create_literal_df
from cupel.quality.rules import QualityError, Unique, enforce
from cupel.sources import files, scratch, tables
from cupel.sources.csv_export import export_csv
from cupel.sources.tables import Table
from cupel.sources.versions import REPLACE, VersionedFolder
from cupel.threads import run_concurrently
from tests.builders import at
from tests.support import assert_same_rows, collect_by_key, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), ["key"])


def pairs(spark, values):
    return create_literal_df(
        spark, list(values.items()), "key int, value string"
    ).coalesce(1)


def read_csv_without_spark(folder):
    """Return the rows of all CSV files under a folder, parsed as a non-Spark consumer would."""
    contents = (file.read_bytes().decode() for file in sorted(folder.rglob("*.csv")))
    return [
        row for text in contents for row in csv.reader(text.splitlines(keepends=True))
    ]


def test_reading_missing_table_returns_none_or_raises(table):
    assert table.read_if_exists() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced_from_itself(spark, table):
    snapshot_df = table.replace(pairs(spark, {1: "a"}))
    table.replace(table.read().withColumn("value", F.upper("value")))
    assert collect_sorted_rows(snapshot_df) == [(1, "a")]
    assert collect_sorted_rows(Table(spark, table.path).read()) == [(1, "A")]


def test_failed_and_rejected_writes_are_not_committed(spark, table):
    table.replace(pairs(spark, {1: "a"}))
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('x'), '') value"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    duplicated_df = table.read().union(table.read())
    with pytest.raises(QualityError, match="unique on key"):
        table.merge(duplicated_df, check=enforce("pairs", [Unique("key")]))
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert table.superseded_folders() == []

    table.merge(pairs(spark, {2: "b"}))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert len(table.superseded_folders()) == 2


@pytest.mark.parametrize(
    ("share", "live_modes"),
    [(1, ["replace", "merges", "merge", "merge"]), (0.1, ["replace"])],
)
def test_merges_and_compaction_match_reference_dict(
    spark, table, monkeypatch, share, live_modes
):
    monkeypatch.setattr(tables, "MAX_PENDING_MERGES", 3)
    monkeypatch.setattr(tables, "MAX_PENDING_SHARE", share)
    rng, expected = Random(5), {}
    for _ in range(7):
        *upserted_keys, deleted_key = rng.sample(range(8), 4)
        batch = {key: rng.choice(["a", "b", None]) for key in upserted_keys}
        table.merge(pairs(spark, batch), gone=pairs(spark, {deleted_key: None}))
        expected = {
            key: value
            for key, value in (expected | batch).items()
            if key != deleted_key
        }
        assert (
            collect_by_key(Table(spark, table.path, ["key"]).read(), "key", "value")
            == expected
        )
    assert [write.mode for write in table.live_writes()] == live_modes


def test_merge_writes_only_upserted_rows(spark, table):
    table.merge(pairs(spark, dict.fromkeys(range(100), "a")))
    table.merge(pairs(spark, {1: "b"}))
    assert table.read_writes(table.live_writes()[-1:]).count() == 1


def test_appends_are_compacted_at_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_APPENDS", 2)
    for key in range(3):
        table.insert_new(pairs(spark, {0: "again", key: "first"}))
        table.gather_appends()
    assert collect_by_key(table.read(), "key", "value") == dict.fromkeys(
        range(3), "first"
    )
    assert len(table.live_writes()) == 1


def test_append_compaction_skips_large_write(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_APPENDS", 3)
    table.append(pairs(spark, {key: str(key) for key in range(5000)}))
    (large_write,) = table.live_writes()
    for key in (-1, -2, -3):
        table.append(pairs(spark, {key: "small"}))
        table.gather_appends()
    assert table.live_writes()[:-1] == [large_write]
    assert table.read().count() == 5003


def test_live_writes_avoids_directory_listing(spark, tmp_path, monkeypatch):
    writer = VersionedFolder(spark, str(tmp_path))
    exists_calls = []
    original_exists = files.exists
    for version in range(1, 71):
        with writer.publishing(REPLACE, f"write-{version}"):
            pass
    monkeypatch.delattr(files, "find")
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    reader = VersionedFolder(spark, str(tmp_path))
    assert [write.label for write in reader.live_writes()] == ["write-70"]
    assert len(exists_calls) == 13
    assert reader.next_number() == 71 and len(exists_calls) == 14


def test_only_changed_rows_are_merged_and_large_merges_are_compacted(
    spark, table, settings
):
    table.merge_changed(pairs(spark, {1: "a", 2: None, 3: "c"}))
    table.merge_changed(pairs(spark, {1: "a", 2: None, 3: None, 4: "d"}))
    table.settle()
    assert collect_sorted_rows(table.read_writes(table.live_writes()[1:]), "key") == [
        (3,),
        (4,),
    ]
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table.settle()
    assert collect_sorted_rows(table.read_writes(table.live_writes())) == [
        (1, "a"),
        (2, None),
        (3, None),
        (4, "d"),
    ]


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    # Synthetic strings that CSV writers and readers commonly mishandle.
    edge_cases = [
        None,
        "",
        " ",
        '""',
        '"',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "null",
        "007",
        " x\t",
        "#é🙂",
    ]
    edge_cases += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "\ufeffx",
        "a\0b",
        "x" * 100_000,
    ]
    rows = [(text, [text], at("2025-03-09T02:30:00.000001")) for text in edge_cases]
    rows += [(None, None, None), ("", [], None)]
    df = create_literal_df(
        spark, rows, "text string, texts array<string>, time timestamp_ntz"
    )
    assert_same_rows(export_csv(df, str(tmp_path / "export")), df)


def test_csv_export_replaces_previous_export_and_skips_empty_tables(spark, tmp_path):
    export_dir = tmp_path / "export"
    assert export_csv(pairs(spark, {}), str(export_dir)).count() == 0
    assert not export_dir.exists()

    export_csv(pairs(spark, {1: "old"}), str(export_dir))
    export_csv(pairs(spark, {2: 'a "b",\nc'}), str(export_dir))
    assert read_csv_without_spark(export_dir) == [["key", "value"], ["2", 'a "b",\nc']]
    export_csv(pairs(spark, {}), str(export_dir))
    assert read_csv_without_spark(export_dir) == []
    assert ["1", "old"] in read_csv_without_spark(tmp_path / "_export.history")


@pytest.mark.parametrize("long_rows", ["id >= 18000", "id % 2000 = 0"])
def test_csv_files_fit_max_partition_bytes_with_skewed_row_sizes(
    spark, tmp_path, settings, long_rows
):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    text_expr = f"repeat('é', if({long_rows}, 1000, 50)) AS text"
    df = spark.range(20_000, numPartitions=1).selectExpr("id", text_expr)
    assert_same_rows(export_csv(df, str(tmp_path / "export")), df)
    file_sizes = [file.stat().st_size for file in (tmp_path / "export").glob("*.csv")]
    assert 1024**2 / 2 < max(file_sizes) <= 1024**2


def test_csv_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_csv(pairs(spark, {1: "a"}), str(tmp_path))


def test_repeat_until_keeps_only_last_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_CONF))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = scratch.repeat_until(
        spark.range(1),
        lambda df: df.selectExpr("id + 1 AS id"),
        lambda df: df.first().id == 3,
    )
    assert (
        collect_sorted_rows(result_df) == [(3,)]
        and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    )


def test_scratch_scope_cleans_up_only_its_own_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_CONF))
    unscoped_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        run_concurrently(spark, lambda: scratch.materialize(spark.range(1)))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
