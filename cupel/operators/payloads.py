"""Strict, lossless parsing of JSON payloads.

Spark's JSON parser has three limitations. It ignores any content after the first value. When it
reads a value as a string, numbers are round-tripped through a double. It also strips the quotes
from strings, so ``"{}"`` is indistinguishable from an object. Each is worked around with a random
marker that cannot occur in a payload: markers are inserted before parsing and removed afterwards.
"""

from collections.abc import Iterable, Mapping
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cupel.operators.shapes import optimization_barrier

# Declare a field with this type to keep its raw JSON text, including the quotes around strings.
JSON_TEXT = "variant"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARK, _NUMBER_MARK, _STRING_MARK = (prefix + token_hex(8) for prefix in "ENS")

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,\]}])"
# Matches the end of any number, which is much faster than searching for the full number.
_NUMBER_END_PATTERN = r"\d\s*+[,\]}]"
_PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
_VALUE_PREFIX_PATTERN = r"[:,\[]\s*+"
# Matches the first character of a non-string value.
_NON_STRING_START_PATTERN = r"[{\[\dtf-]"

# Matches a line starting like parser output for a non-empty object or array, a double or minus zero.
_AMBIGUOUS_LINE_PATTERN = (
    r'\n(?:\{"|\[(?:["{\[\d-]|true|false|null)|-?\d++\.\d|"?-?Infinity|0\n)'
)
# Long enough to detect a double: those with eight or more integer digits use scientific notation.
_CHECK_PREFIX_LENGTH = 10
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|{_PLAIN_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})'
# Matches the opening quote of a string value (not a key) that could look like another type unquoted.
_AMBIGUOUS_STRING_PATTERN = rf'{_VALUE_PREFIX_PATTERN}(?="(?:{_NON_STRING_START_PATTERN}|\\u))(?!{_STRING_PATTERN}\s*:)"'


def text_fields_schema(keys: Iterable[str]) -> str:
    """Return a DDL schema that reads each key as text: strings unescaped, other values as JSON."""
    return (
        "struct<" + ", ".join(f"`{key}`: string" for key in dict.fromkeys(keys)) + ">"
    )


def with_json_object(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, or null if it is not a valid JSON object.

    Numbers keep their original formatting. A field or array element of the wrong JSON type becomes
    null without affecting the others. If ``schema`` is a map type, only the keys are reliable.
    """
    declared_type = DataType.fromDDL(schema)
    parser_type = _to_parser_type(declared_type)
    is_all_text = parser_type == declared_type
    fields = declared_type.names if isinstance(declared_type, StructType) else []
    if fields:
        parser_type.add(_END_MARK, StringType())

    marked_json = F.regexp_replace(
        json_col, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARK}$2{_NUMBER_MARK}"'
    )
    marked_json = F.when(
        F.col(json_col).rlike(_NUMBER_END_PATTERN), marked_json
    ).otherwise(F.col(json_col))
    if not is_all_text:
        marked_json = F.regexp_replace(
            marked_json, _AMBIGUOUS_STRING_PATTERN, f"$0{_STRING_MARK}"
        )

    def parse(use_markers: Column) -> Column:
        """Parse as an array, which is ``[value, end marker]`` only for exactly one JSON value."""
        json_text = F.when(use_markers, marked_json).otherwise(F.col(json_col))
        suffix = F.lit(f',{{"{_END_MARK}":"'), use_markers.cast("string"), F.lit('"}]')
        return F.from_json(
            F.concat(F.lit("["), json_text, *suffix),
            ArrayType(parser_type),
            _STRICT_JSON_OPTIONS,
        )

    def parse_if_needed(acc: Column, is_retry: Column) -> Column:
        return F.when(
            ~is_retry | _needs_reparse(acc, fields), parse(is_retry)
        ).otherwise(acc)

    if is_all_text and fields:
        # Inserting markers costs more than parsing, so only ambiguous rows are reparsed with them.
        parsed_pair = F.aggregate(
            F.lit([False, True]),
            F.lit(None).cast(ArrayType(parser_type)),
            parse_if_needed,
        )
    else:
        parsed_pair = parse(F.lit(not is_all_text))

    has_markers = F.expr(
        f"if(size(_pair) = 2, get(_pair, 1)['{_END_MARK}'], NULL) = 'true'"
    )
    restored = F.expr(
        f"get(transform(slice(_pair, 1, 1), it -> {_restore_type_sql('it', declared_type)}), 0)"
    )
    unmarked = F.get("_pair", 0).dropFields(_END_MARK) if fields else F.get("_pair", 0)
    parsed_object = F.when(has_markers, restored)
    return (
        df.withColumn("_pair", parsed_pair)
        .withColumn(
            "_object",
            (
                parsed_object.when(~has_markers, unmarked)
                if is_all_text
                else parsed_object
            ),
        )
        .withColumn(output_col, optimization_barrier(F.col("_object")))
        .drop("_pair", "_object")
    )


def _needs_reparse(parsed_pair: Column, fields: Iterable[str]) -> Column:
    """Check whether parsing returned null or a field may contain a reformatted number."""
    parsed_object = F.get(parsed_pair, 0)
    prefixes = (
        parsed_object[field].substr(1, _CHECK_PREFIX_LENGTH) for field in fields
    )
    return F.isnull(parsed_pair) | F.concat_ws(
        "\n", F.lit(""), *prefixes, F.lit("")
    ).rlike(_AMBIGUOUS_LINE_PATTERN)


def _to_parser_type(declared_type: DataType) -> DataType:
    """Convert a declared type to the schema passed to ``from_json``.

    Objects in arrays are read as strings, so that one type mismatch does not null the whole array.
    """
    if isinstance(declared_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_parser_type(field.dataType))
                for field in declared_type
            ]
        )
    if isinstance(declared_type, ArrayType):
        return ArrayType(StringType())
    return StringType() if isinstance(declared_type, VariantType) else declared_type


def _restore_type_sql(value_sql: str, declared_type: DataType) -> str:
    """Build SQL that strips the markers from a parsed value and restores its declared type."""
    no_string_markers = f"replace({value_sql}, '{_STRING_MARK}')"
    no_markers = f"""regexp_replace({no_string_markers}, '"?{_NUMBER_MARK}"?', '')"""
    text_sql = f"if(contains({value_sql}, '{_NUMBER_MARK}'), {no_markers}, {no_string_markers})"
    match declared_type:
        case StringType():
            return text_sql
        case VariantType():
            is_json_string = f"{value_sql} NOT RLIKE r'^(?:{_NON_STRING_START_PATTERN}|{_NUMBER_MARK})'"
            return f"if({is_json_string}, btrim(to_json(array({text_sql})), '[]'), {text_sql})"
        case StructType():
            field_exprs = {
                f.name: _restore_type_sql(f"{value_sql}.`{f.name}`", f.dataType)
                for f in declared_type
            }
            return _nullable_struct_sql(value_sql, field_exprs)
        case ArrayType(elementType=element_type):
            if isinstance(element_type, StructType):
                parse_sql = f"from_json(it, '{_to_parser_type(element_type).toDDL()}')"
                value_sql = f"transform({value_sql}, it -> if(startswith(it, '{{'), {parse_sql}, NULL))"
            return (
                f"transform({value_sql}, it -> {_restore_type_sql('it', element_type)})"
            )
    return value_sql


def _nullable_struct_sql(value_sql: str, field_exprs: Mapping[str, str]) -> str:
    """Build SQL for a struct of ``field_exprs`` that is null when ``value_sql`` is null."""
    struct_args = ", ".join(
        f"'{name}', {expression}" for name, expression in field_exprs.items()
    )
    return f"if({value_sql} IS NULL, NULL, named_struct({struct_args}))"
