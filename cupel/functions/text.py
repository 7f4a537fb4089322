"""Normalization of free text and email addresses."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, TimestampNTZType


def clean(text: Column | str) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and non-breaking spaces are kept."""
    return F.nullif(F.trim(text), F.lit(""))


def email_address(text: Column | str) -> Column:
    """Normalize an email for matching across systems by cleaning and lowercasing it."""
    return F.lower(clean(text))


def to_string_array(fields: Iterable[StructField], places: int | None = None) -> Column:
    """Serialize columns to a string array so that rows with different schemas can be combined.

    Timestamps include microseconds and arrays become JSON. Doubles are rounded to ``places``
    decimal places, if given.
    """

    def format_field(field: StructField) -> Column:
        value = F.col(field.name)
        match field.dataType:
            case ArrayType():
                return F.to_json(value, {"ignoreNullFields": "false"})
            case TimestampNTZType():
                # Formatting functions convert through the session time zone; a cast does not.
                text = value.cast("string")
                return F.concat(text, F.substr(F.lit(".000000"), F.length(text) - 18))
            case DoubleType() if places is not None:
                value = value.cast(f"decimal(38, {places})")
        return value.cast("string")

    return F.array(*map(format_field, fields)).cast("array<string>")
