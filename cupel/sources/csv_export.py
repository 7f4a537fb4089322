"""Lossless CSV export and read-back."""

import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cupel.operators.sizing import bytes_per_read_task
from cupel.sources import files

# RFC 4180 quoting. Null is written as an empty field and the empty string as a quoted empty field.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_NESTED_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": _CSV_OPTIONS["timestampNTZFormat"],
    "timestampFormat": _CSV_OPTIONS["timestampFormat"],
}

# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 500_000
# Row sizes are measured per block so that one outlier row does not make every file tiny.
_ROWS_PER_BLOCK = 1024

_MARKER_FILE = "_EXPORT"


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as CSV, replacing the directory ``path``, and return the data as read back.

    Files are UTF-8 with a header, and nested columns are serialized as JSON. They are written to a
    staging directory and then moved into place. A previous export is archived in the sibling
    directory ``_<name>.history``; any other content at ``path`` raises ``FileExistsError``. No data
    files are written for an empty DataFrame. Excluding the header and quoting, each file holds at
    most ``spark.sql.files.maxPartitionBytes`` of text, or a single row.

    CSV cannot represent a row consisting of a single null, so a table with one nullable column
    needs a second column to be exported without losing rows.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if files.find(spark, f"{path}/*") and not files.exists(
        spark, f"{path}/{_MARKER_FILE}"
    ):
        raise FileExistsError(f"{path} holds files that are not an earlier export")
    parent, separator, name = path.rpartition("/")
    history_dir = f"{parent}{separator}_{name}.history"
    timestamp = time.time_ns()
    staging_dir = f"{history_dir}/draft-{timestamp}"
    is_empty = df.isEmpty()
    if is_empty and not files.exists(spark, path):
        return df
    if not is_empty:
        flat_df = df.withColumns(
            {
                c: F.to_json(c, _NESTED_JSON_OPTIONS)
                for c in _get_nested_fields(df.schema)
            }
        )
        flat_df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=_rows_per_file(flat_df)
        ).csv(staging_dir)
    files.write_new_file(spark, f"{staging_dir}/{_MARKER_FILE}", "")
    if files.exists(spark, path):
        files.move(spark, path, f"{history_dir}/until-{timestamp}")
    files.move(spark, staging_dir, path)
    return df if is_empty else read_export(spark, path, df.schema)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema, parsing nested columns from JSON."""
    nested_fields = _get_nested_fields(schema)
    flat_fields = [
        StructField(f.name, StringType()) if f.name in nested_fields else f
        for f in schema
    ]
    # Spark reads both empty fields and fields equal to nullValue as null. nullValue defaults to
    # the empty string, so use a random sentinel to preserve quoted empty strings.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex)
    df = reader.schema(StructType(flat_fields)).csv(path)
    return df.withColumns(
        {
            c: F.from_json(c, nested_fields[c], _NESTED_JSON_OPTIONS)
            for c in nested_fields
        }
    )


def _rows_per_file(flat_df: DataFrame) -> int:
    """Return how many rows fit in one read task, even if the largest rows are clustered."""
    columns = [f"_{index}" for index in range(len(flat_df.columns))]
    row_text = F.concat_ws("", *(F.col(c).cast("string") for c in columns))
    block_id = F.expr(f"monotonically_increasing_id() div {_ROWS_PER_BLOCK}")
    max_row_bytes, max_block_bytes = (
        flat_df.toDF(*columns)
        .select(
            block_id.alias("block"),
            (F.octet_length(row_text) + len(columns)).alias("size"),
        )
        .groupBy("block")
        .agg(F.max("size").alias("longest"), F.sum("size").alias("total"))
        .agg(F.max("longest"), F.max("total"))
        .first()
    )
    task_bytes = bytes_per_read_task(flat_df.sparkSession)
    max_rows = max(
        1, task_bytes // max_row_bytes, task_bytes // max_block_bytes * _ROWS_PER_BLOCK
    )
    return min(max_rows, _ROWS_PER_FILE)


def _get_nested_fields(schema: StructType) -> dict[str, DataType]:
    nested_types = ArrayType, MapType, StructType
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, nested_types)
    }
