"""Builders for small raw test tables. All people, addresses and tickets are synthetic."""

import json
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.sources.raw import SCHEMAS, raw_path

_serial = count()


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def row_id() -> str:
    """Return a monotonically increasing row ID, so the row built later wins a timestamp tie."""
    return f"row-{next(_serial):08d}"


def raw_row(extracted_ts: str = "2025-04-01", **columns) -> dict:
    """Build a row for a flat raw table, including its Airbyte metadata columns."""
    return {
        "_airbyte_raw_id": row_id(),
        "_airbyte_extracted_at": at(extracted_ts),
        **columns,
    }


def user(
    user_id: str, extracted_ts: str = "2025-04-01", boss: str | None = None, **fields
) -> dict:
    defaults = {
        "id": user_id,
        "userPrincipalName": f"{user_id.strip()}@corp.example",
        "displayName": user_id.strip().title(),
        "userType": "Member",
        "manager": boss and json.dumps({"id": boss}),
    }
    return raw_row(extracted_ts, **(defaults | fields))


def raw_ticket(payload: str | None, emitted_ts: str = "2025-04-01") -> dict:
    return {
        "_airbyte_ab_id": row_id(),
        "_airbyte_data": payload,
        "_airbyte_emitted_at": at(emitted_ts),
    }


def ticket(ticket_id: int | str, emitted_ts: str = "2025-04-01", **fields) -> dict:
    return raw_ticket(json.dumps({"id": ticket_id, **fields}), emitted_ts)


def page(
    page_id: int, body: dict | str | None, synced_ts: str = "2025-07-07", **columns
) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"page_id": page_id, "synced_at": at(synced_ts), "body": text, **columns}


def create_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        _as_arrow(table, rows), StructType.fromDDL(SCHEMAS[table])
    )


def append_input_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    path = Path(raw_path(str(data_dir), table))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_as_arrow(table, rows), path / f"part-{next(_serial):08d}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def _as_arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )
