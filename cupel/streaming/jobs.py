"""Streaming jobs that read from a directory of input tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel import catalog
from cupel.bronze.landing import land_tickets
from cupel.bronze.views import user_view
from cupel.identity.xref import CRM
from cupel.plans.inputs import ModelInputs
from cupel.sources import files
from cupel.sources.raw import stream_raw
from cupel.sources.scratch import materialize, scratch_scope
from cupel.sources.tables import TableName, Warehouse
from cupel.streaming import batches

# A foreachBatch handler, called with the micro-batch DataFrame and its batch ID.
BatchJob = Callable[[DataFrame, int], None]

# Names of the StreamingJobs methods that start a job.
JOB_NAMES = "land_tickets upsert_tickets upsert_staff sales_deals open_backlog sync_volume".split()


@dataclass(frozen=True)
class StreamingJobs:
    """Starts streaming jobs, resuming from checkpoints stored in the warehouse.

    ``every`` is the processing-time trigger interval, such as ``"1 minute"``. Without it, a job
    processes all available files and stops. Micro-batches are limited by ``bytes_per_batch``, or by
    ``files_per_batch`` if that is set.
    """

    warehouse: Warehouse
    data_dir: str
    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 16 * 1024**3

    def land_tickets(self) -> StreamingQuery:
        """Ingest each incoming page of tickets into bronze exactly once."""
        return self._start(
            "land_tickets",
            "ticket_pages",
            lambda pages_df, _: land_tickets(self.warehouse, pages_df),
        )

    def upsert_tickets(self) -> StreamingQuery:
        """Upsert incoming tickets into the live silver table."""
        return self._start(
            "upsert_tickets",
            "raw_tickets",
            lambda batch_df, _: batches.upsert_tickets(self.warehouse, batch_df),
        )

    def upsert_staff(self) -> StreamingQuery:
        """Upsert incoming directory users into the live golden record."""
        return self._start(
            "upsert_staff",
            "raw_users",
            lambda batch_df, _: batches.upsert_staff(
                self.warehouse, user_view(batch_df)
            ),
        )

    def sales_deals(self) -> StreamingQuery:
        """Upsert deals into the live gold table, using a startup snapshot of staff and owners."""
        inputs = ModelInputs(self.warehouse.spark, self.data_dir)
        staff_df = materialize(inputs.people())
        xref_df = materialize(inputs.mappings(staff_df, [CRM]))
        return self._start(
            "sales_deals",
            "raw_deals",
            lambda batch_df, _: batches.upsert_sales_deals(
                self.warehouse, batch_df, xref_df, staff_df
            ),
        )

    def open_backlog(self) -> StreamingQuery:
        """Maintain open ticket counts per group and priority."""
        process_batch = partial(batches.count_open_backlog, self.warehouse)
        return self._start_counting(
            "open_backlog", catalog.LIVE_OPEN_BACKLOG, process_batch
        )

    def sync_volume(self) -> StreamingQuery:
        """Maintain landed row and ticket counts per sync date."""
        process_batch = partial(batches.count_sync_volume, self.warehouse)
        return self._start_counting(
            "sync_volume", catalog.LIVE_SYNC_VOLUME, process_batch
        )

    def _start_counting(
        self, job_name: str, counts_table: TableName, process_batch: BatchJob
    ) -> StreamingQuery:
        """Start a counting job, failing if its table exists but its checkpoint is missing.

        Updates are deduplicated by batch ID, and batch IDs reset without the checkpoint.
        """
        has_checkpoint = files.find(self.warehouse.spark, self._checkpoint(job_name))
        if self.warehouse[counts_table].exists() and not has_checkpoint:
            raise RuntimeError(
                f"{counts_table.name} cannot be continued without {self._checkpoint(job_name)}"
            )
        return self._start(job_name, "raw_tickets", process_batch)

    def _checkpoint(self, job_name: str) -> str:
        return self.warehouse.path("checkpoints", job_name)

    def _start(
        self, job_name: str, source_table: str, process_batch: BatchJob
    ) -> StreamingQuery:
        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        rate_limit = {"maxBytesPerTrigger": self.bytes_per_batch}
        if self.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.files_per_batch}
        stream_df = stream_raw(
            self.warehouse.spark, self.data_dir, source_table, rate_limit
        )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_in_scratch_scope)
            .option("checkpointLocation", self._checkpoint(job_name))
            .trigger(**trigger)
            .start()
        )
