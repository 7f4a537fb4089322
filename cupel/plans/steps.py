"""Build step runner that can resume an interrupted or failed run."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from cupel import threads
from cupel.sources import files
from cupel.sources.scratch import scratch_scope
from cupel.sources.tables import Warehouse

logger = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"

_LOG_FOLDER = "audit/run_log"
_LOG_SCHEMA = (
    "run_time timestamp_ntz, step string, status string, seconds double, error string"
)


@dataclass(frozen=True)
class Step:
    """An idempotent unit of work and the names of the upstream steps it depends on."""

    name: str
    work: Callable[[], object]
    after: Sequence[str] = ()


class BuildError(Exception):
    """Raised when steps fail. Rerunning with the same run time resumes from the failed steps."""


def format_run_name(run_time: datetime) -> str:
    """Return the run name, which is shared by all attempts with the same run time."""
    return f"run-{run_time:%Y%m%dT%H%M%S}"


def run_steps(warehouse: Warehouse, steps: Sequence[Step], run_time: datetime) -> None:
    """Run the steps that have not yet succeeded for this run time, in dependency order.

    When a step fails, only its downstream steps are skipped. Every outcome is written to the
    run log.
    """
    spark = warehouse.spark
    log_dir = warehouse.path(_LOG_FOLDER, format_run_name(run_time))
    errors: dict[str, Exception] = {}

    def run_step(step: Step, upstream: list[Future]) -> str:
        if files.find(spark, f"{log_dir}/{step.name}.{SUCCEEDED}.*"):
            return SUCCEEDED
        status = (
            SUCCEEDED
            if all(future.result() == SUCCEEDED for future in upstream)
            else SKIPPED
        )
        start_time = time.monotonic()
        if status != SKIPPED:
            try:
                with scratch_scope():
                    step.work()
            except Exception as error:
                logger.exception("Step %s failed", step.name)
                status, errors[step.name] = FAILED, error
        log_entry = {
            "run_time": run_time.isoformat(),
            "step": step.name,
            "status": status,
            "seconds": time.monotonic() - start_time,
            "error": str(errors[step.name]) if status == FAILED else None,
        }
        log_path = f"{log_dir}/{step.name}.{status}.{time.time_ns()}.json"
        files.write_new_file(spark, log_path, json.dumps(log_entry))
        return status

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in steps:
            upstream = [futures[name] for name in step.after]
            futures[step.name] = threads.start(
                spark, pool, partial(run_step, step, upstream)
            )
    skipped = [name for name, future in futures.items() if future.result() == SKIPPED]
    if errors:
        raise BuildError(f"Failed: {list(errors)}; skipped: {skipped}") from [
            *errors.values()
        ][0]


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the outcome of every step attempt across all runs."""
    return warehouse.spark.read.schema(_LOG_SCHEMA).json(
        warehouse.path(_LOG_FOLDER, "*")
    )
