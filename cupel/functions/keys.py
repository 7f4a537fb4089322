"""Deterministic surrogate keys.

All keys are derived from row values. Random keys would change when Spark recomputes partitions
after losing an executor, which would break references between rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGN_BIT = -(2**63)


def name_based_uuid(namespace: str, name: Column | str) -> Column:
    """Return a deterministic MD5-based UUID for a name within a namespace."""
    return _format_uuid(F.md5(F.concat(F.lit(f"{namespace}:"), name)), version=3)


def sortable_row_uuid(feed: str, page_id: Column, element_index: Column) -> Column:
    """Return a UUID that sorts by page id, then by index within the page.

    Silver models break timestamp ties by the highest row id, so the last record fetched is kept.
    """
    position = F.format_string(
        "%016x%08x", page_id.bitwiseXOR(_SIGN_BIT), element_index
    )
    return _format_uuid(F.concat(position, F.md5(F.lit(feed))), version=8)


def xref_surrogate_key(
    source_system: Column | str, source_user_id: Column | str
) -> Column:
    """Return the cross-reference key: the MD5 of the system and user id, separated by ``||``."""
    return F.md5(F.concat(source_system, F.lit("||"), source_user_id))


def _format_uuid(hex_digits: Column, version: int) -> Column:
    """Format the first 30 hex digits as a UUID, inserting the RFC 9562 version and variant."""
    pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digits, pattern, f"$1-$2-{version}$3-8$4-$5")
