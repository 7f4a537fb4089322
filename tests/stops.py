"""Fault injection helpers for simulating a crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from cupel.plans.steps import BuildError
from cupel.sources import files
from cupel.sources.tables import TableName


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(table: TableName) -> Iterator[None]:
    """Crash the next write to `table` before it commits, and assert that the block fails."""
    write_new_file = files.write_new_file

    def write_or_crash(spark: SparkSession, location: str, text: str) -> None:
        if f"/{table.layer}/{table.name}/" in location:
            failed_writes.append(location)
            raise SimulatedCrash
        write_new_file(spark, location, text)

    failed_writes = []
    with patch.object(files, "write_new_file", write_or_crash):
        with pytest.raises((SimulatedCrash, BuildError, StreamingQueryException)):
            yield
    assert failed_writes
