"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cupel.sources.files import TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block when it ends, not on application exit."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory under the cluster's shared checkpoint directory and return its path."""
    return _create_temp_folder(spark).location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode has a temp directory fallback."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage. Unlike a cache, the copy survives executor loss, supports column
    pruning, and lets Spark choose join strategies from the actual data size.
    """
    return _write_and_reload(df, _create_temp_folder(df.sparkSession))


def repeat_until(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done``, materializing each iteration and deleting the previous."""
    folder = _create_temp_folder(initial_df.sparkSession)
    df = _write_and_reload(initial_df, folder)
    while not is_done(df):
        previous_folder = folder
        folder = _create_temp_folder(df.sparkSession)
        df = _write_and_reload(step(df), folder)
        previous_folder.remove()
    return df


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(folder.remove)
    return folder


def _write_and_reload(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    location = f"{folder.location}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
