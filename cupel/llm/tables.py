"""Corpus table schemas and readers. Each table is a file or folder named ``<name>.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.sizing import with_sized_shuffles
from cupel.sources.raw import raw_path

# Columns required by the jobs. Tables may have additional columns.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns.

    Shuffle partitions and Arrow batch size are tuned for the table unless already set in the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        # Each task holds several off-heap copies of a batch, and the default batch size is 64 MB.
        spark.conf.set(_ARROW_BATCH_BYTES, "12m")
    return with_sized_shuffles(spark.read.parquet(raw_path(data_dir, name)))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
