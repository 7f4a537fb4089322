"""Tables on plain Parquet with atomic commits, so readers never see partial writes."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.merge import (
    filter_changed_rows,
    filter_to_key_range,
    filter_to_batch_keys,
    filter_new_keys,
    filter_newer_versions,
)
from cupel.operators.ranking import latest_per_key
from cupel.operators.shapes import union_all
from cupel.operators.sizing import (
    fits_broadcast,
    materialize_if_expensive,
    with_sized_shuffles,
)
from cupel.sources import files
from cupel.sources.scratch import create_scratch_folder
from cupel.sources.versions import (
    ALL_MERGES,
    APPEND,
    MERGE,
    REPLACE,
    VersionedFolder,
    FolderVersion,
)

# Validates written rows before they are committed; raising aborts the commit.
Check = Callable[[DataFrame], None]

# A merge writes only a delta (merge-on-read). Once this many deltas are pending they are compacted
# into one. The whole table is rewritten only when they exceed this fraction of its size.
MAX_PENDING_MERGES = 8
MAX_PENDING_SHARE = 0.25

MAX_LIVE_APPENDS = 100

_WATERMARK_LABEL_PREFIX = "up-to-write-"


class Table(VersionedFolder):
    """A versioned Parquet table. Merging requires ``keys``, which must be non-null columns."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        # Cache the schemas of recent versions to avoid a schema inference job on read.
        self._recent_schemas: deque[tuple[FolderVersion, StructType]] = deque(
            maxlen=2 * MAX_PENDING_MERGES
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        versions = self.live_writes()
        if not versions:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._apply(versions, self._changes(versions))

    def read_if_exists(self) -> DataFrame | None:
        """Return a snapshot of the table, or None if it has not been written yet."""
        return self.read() if self.exists() else None

    def read_writes(self, versions: Sequence[FolderVersion]) -> DataFrame:
        """Read the given versions as written, without applying merges."""
        schema = dict(self._recent_schemas.copy()).get(versions[-1])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return with_sized_shuffles(
            reader.parquet(*(version.folder for version in versions))
        )

    def replace(
        self, rows: DataFrame, label: str = "rows", check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self.read_writes([self._publish(rows, REPLACE, label, check)])

    def append(self, rows: DataFrame, label: str = "rows") -> DataFrame:
        """Append ``rows`` and return the written rows. Only for tables never merged into."""
        return self.read_writes([self._publish(rows, APPEND, label)])

    def gather_appends(self) -> None:
        """Compact recent appends into one version once there are too many to list quickly.

        A version larger than all later ones combined is skipped, so a row is rewritten only as
        often as the table doubles in size.
        """
        versions = self.live_writes()
        if len(versions) <= MAX_LIVE_APPENDS:
            return
        sizes = [self._size([version]) for version in versions]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), 0
        )
        rows = self.read_writes(versions[start_index:])
        rows = rows.sortWithinPartitions(*self.keys) if self.keys else rows
        self._publish(rows, APPEND, "gathered", replacing=versions[start_index:])

    def insert_new(self, rows: DataFrame, label: str = "rows") -> DataFrame:
        """Append the rows whose key is not already in the table, and return the inserted rows."""
        if self.exists():
            rows = materialize_if_expensive(rows)
            rows = filter_new_keys(
                rows, filter_to_batch_keys(self.read(), rows, self.keys), self.keys
            )
        return self.append(rows, label)

    def unseen_by(self, *targets: "Table") -> tuple[DataFrame, str] | None:
        """Return the appended rows some target has not loaded and their watermark label, or None.

        The watermark is a version number rather than a timestamp, so an incremental load neither
        rereads old rows nor misses late-arriving ones.
        """

        def get_watermark(target: Table) -> int:
            label_parts = (
                version.label.partition(_WATERMARK_LABEL_PREFIX)
                for version in target.live_writes()
            )
            return max(
                (int(number) for _, prefix, number in label_parts if prefix), default=0
            )

        watermark = min(map(get_watermark, targets))
        if new_versions := [
            version for version in self.live_writes() if version.number > watermark
        ]:
            return (
                self.read_writes(new_versions),
                f"{_WATERMARK_LABEL_PREFIX}{new_versions[-1].number}",
            )
        return None

    def merge(
        self,
        rows: DataFrame,
        label: str = "rows",
        gone: DataFrame | None = None,
        check: Check | None = None,
    ) -> None:
        """Atomically upsert ``rows``, which must be unique by key, and delete keys in ``gone``."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to merge on")
        versions = self.live_writes()
        if not versions:
            self._publish(rows, REPLACE, label, check)
            return
        changes_df = rows.withColumn("_is_gone", F.lit(False))
        if gone is not None:
            changes_df = union_all(
                [changes_df, gone.select(*self.keys, F.lit(True).alias("_is_gone"))]
            )
        pending_merges = [version for version in versions if version.holds_changes]
        if (
            pending_merges
            and self._size(pending_merges) > self._size(versions) * MAX_PENDING_SHARE
        ):
            snapshot_df = self._apply(versions, self._changes(versions, changes_df))
            self._publish(snapshot_df, REPLACE, label, check)
        elif len(pending_merges) >= MAX_PENDING_MERGES:
            self._publish(
                self._changes(versions, changes_df),
                ALL_MERGES,
                label,
                check,
                pending_merges,
            )
        else:
            self._publish(changes_df, MERGE, label, check)

    def merge_newer(
        self, rows: DataFrame, order: Sequence[str], label: str = "rows"
    ) -> None:
        """Upsert the rows that are new, or newer by ``order`` than the stored row for their key."""
        if self.exists():
            rows = materialize_if_expensive(rows)
            rows = filter_newer_versions(rows, self.read_near(rows), self.keys, order)
        self.merge(rows, label)

    def merge_changed(
        self, rows: DataFrame, ignoring: Sequence[str] = (), check: Check | None = None
    ) -> None:
        """Upsert new and changed rows, excluding the ``ignoring`` columns from the comparison."""
        self.merge(
            filter_changed_rows(rows, self.read_if_exists(), self.keys, ignoring),
            check=check,
        )

    def read_near(self, batch_df: DataFrame) -> DataFrame:
        """Read the rows in a batch's key range. Files are sorted, which enables data skipping."""
        return filter_to_key_range(self.read(), batch_df, self.keys[0])

    def settle(self) -> None:
        """Compact pending merges into the base table if they are too large to broadcast on read."""
        versions = self.live_writes()
        if (changes_df := self._changes(versions)) is not None and not fits_broadcast(
            changes_df
        ):
            self._publish(
                self._apply(versions, changes_df), REPLACE, versions[-1].label
            )

    def _changes(
        self, versions: Sequence[FolderVersion], *new_deltas: DataFrame
    ) -> DataFrame | None:
        """Return the latest change per key across the stored deltas and ``new_deltas``."""
        deltas = [
            *(
                self.read_writes([version])
                for version in versions
                if version.holds_changes
            ),
            *new_deltas,
        ]
        if len(deltas) <= 1:
            return deltas[0] if deltas else None
        sequenced_deltas = (
            df.withColumn("_turn", F.lit(index)) for index, df in enumerate(deltas)
        )
        return latest_per_key(union_all(sequenced_deltas), self.keys, ["_turn"]).drop(
            "_turn"
        )

    def _apply(
        self, versions: Sequence[FolderVersion], changes_df: DataFrame | None
    ) -> DataFrame:
        """Read the base (non-merge) versions and apply the upserts and deletes in ``changes_df``."""
        base_df = self.read_writes(
            [version for version in versions if not version.holds_changes]
        )
        if changes_df is None:
            return base_df
        upserts_df = changes_df.filter("NOT _is_gone").drop("_is_gone")
        return filter_new_keys(base_df, changes_df, self.keys).unionByName(upserts_df)

    def _size(self, versions: Sequence[FolderVersion]) -> int:
        return sum(
            files.size_in_bytes(self.spark, version.folder) for version in versions
        )

    def _publish(
        self,
        rows: DataFrame,
        mode: str,
        label: str,
        check: Check | None = None,
        replacing: Sequence[FolderVersion] = (),
    ) -> FolderVersion:
        # Appends stay in arrival order so that time filters can skip most of their data.
        output_df = (
            rows.sortWithinPartitions(*self.keys)
            if self.keys and mode != APPEND
            else rows
        )
        with self.publishing(mode, label, replacing) as version:
            output_df.write.parquet(version.folder)
            self._recent_schemas.append((version, rows.schema))
            if check:
                check(self.read_writes([version]))
        return version


@dataclass(frozen=True)
class TableName:
    """A warehouse table's layer, name and merge keys."""

    layer: str
    name: str
    keys: tuple[str, ...] = ()


class Warehouse:
    """Tables at ``<root>/<layer>/<name>``. Without a root, they are kept in scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_folder(spark)
        self._tables: dict[TableName, Table] = {}

    def __getitem__(self, table_name: TableName) -> Table:
        table = Table(
            self.spark, self.path(table_name.layer, table_name.name), table_name.keys
        )
        return self._tables.setdefault(table_name, table)

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])
