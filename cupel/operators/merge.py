"""Building blocks for incremental loads. ``target`` is None if the table does not exist yet."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import EPOCH


def high_water_mark(
    target: DataFrame, column: str, default: datetime = EPOCH
) -> datetime:
    """Return the target's latest timestamp as a Python value, which allows predicate pushdown."""
    return target.agg(F.max(column)).first()[0] or default


def filter_to_batch_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return target rows whose key is in the batch; a small batch avoids shuffling the target."""
    return target.join(batch.select(*keys), list(keys), "left_semi").select(
        *target.columns
    )


def filter_to_key_range(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return rows between the batch's min and max key. Literal bounds enable file skipping."""
    return df.filter(F.col(key).between(*batch.agg(F.min(key), F.max(key)).first()))


def filter_new_keys(
    batch: DataFrame, target: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key is not in the target."""
    if target is None:
        return batch
    return batch.join(target.select(*keys), list(keys), "left_anti").select(
        *batch.columns
    )


def upsert_by_key(
    target: DataFrame | None, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite matching target rows in full, even with nulls, and insert new keys. No deletes."""
    if target is None:
        return batch
    return filter_new_keys(target, batch, keys).unionByName(batch)


def preserve_stored_values(
    batch: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Replace the batch's values in ``columns`` with the target's non-null values for that key."""
    if target is None:
        return batch
    existing = target.select(*keys, F.struct(*columns).alias("_kept"))
    coalesced = {name: F.coalesce(f"_kept.{name}", name) for name in columns}
    return (
        batch.join(existing, list(keys), "left")
        .withColumns(coalesced)
        .select(*batch.columns)
    )


def filter_newer_versions(
    batch: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return batch rows that are new or newer by ``order_by``, dropping stale and replayed rows."""
    if target is None:
        return batch
    existing = filter_to_batch_keys(target, batch, keys).select(
        *keys, F.struct(*order_by).alias("_rival")
    )
    is_newer = F.isnull("_rival") | (F.struct(*order_by) > F.col("_rival"))
    return (
        batch.join(existing, list(keys), "left").filter(is_newer).select(*batch.columns)
    )


def filter_changed_rows(
    batch: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    ignore_columns: Sequence[str] = (),
) -> DataFrame:
    """Return batch rows that are new or differ from the target; values are compared null-safely."""
    if target is None:
        return batch
    values = F.struct(
        *(name for name in batch.columns if name not in ignore_columns)
    ).alias("_values")
    batch, target = batch.select("*", values), target.select(*keys, values)
    return filter_new_keys(batch, target, [*keys, "_values"]).drop("_values")
