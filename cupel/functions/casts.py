"""Safe casts that parse raw strings into typed values and return null for invalid input."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# A failed cast costs as much as parsing a whole payload, so validate the format first.
_INTEGER_PATTERN = r"^\s*[-+]?\d+\s*$"

# ISO 8601 extended format. The time zone is in a lookahead, so the match excludes it.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"
_LOCAL_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}(?:\z|{_TIME_PATTERN}(?={_TIMEZONE_PATTERN}?\z))"
)


def read_int(text: Column) -> Column:
    """Parse a 32-bit integer; non-numeric, fractional and out-of-range values become null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def read_long(text: Column) -> Column:
    """Parse a 64-bit integer; non-numeric, fractional and out-of-range values become null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def read_boolean(text: Column) -> Column:
    """Parse only ``true`` or ``false``. A plain cast would also accept ``yes``, ``t`` and ``1``."""
    return F.when(text.isin("true", "false"), text == "true")


def read_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as local time; any time zone suffix is dropped, not applied.

    A plain cast would also accept a bare year such as ``2024``, so the format is validated first.
    """
    return F.regexp_substr(text, F.lit(_LOCAL_TIMESTAMP_PATTERN)).try_cast(
        "timestamp_ntz"
    )


def map_code_to_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a numeric code to its label; null and unmapped codes become ``Unknown``."""
    label_map = F.create_map(*(F.lit(item) for pair in labels.items() for item in pair))
    return F.coalesce(F.try_element_at(label_map, code), F.lit(UNKNOWN))
