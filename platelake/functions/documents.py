"""Strict JSON parsing, and JSON serialization with string values.

Spark's built-in parser is permissive: it ignores content after the first value and coerces any
value in a string field to a string. Both would silently let corrupt records into the lake.
"""

import operator
import re
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    forall,
    from_json,
    get,
    lit,
    regexp_like,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from platelake.functions.numbers import decimal_text
from platelake.functions.times import utc_text
from platelake.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, record

ANY_JSON = VariantType()

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# The `schema_of_variant` output for each JSON type. Integers beyond 64 bits become decimals.
_TYPE_PATTERNS = {
    "string": "STRING",
    "null": "VOID",
    "object": "OBJECT",
    "integer": r"BIGINT|DECIMAL\((?:19|[23]\d),0\)",
    "number": "BIGINT|DECIMAL|DOUBLE",
}


def has_json_type(variant: Column | str, *json_types: str) -> Column:
    """Check whether a variant has one of the given JSON types. Missing values return null."""
    patterns = "|".join(_TYPE_PATTERNS[name] for name in json_types)
    return schema_of_variant(variant).rlike(f"^(?:{patterns})")


def json_value(variant: Column | str, json_type: str, sql_type: str) -> Column:
    """Cast a variant to `sql_type`, returning null if it is not a `json_type` or the cast fails."""
    return when(
        has_json_type(variant, json_type), try_variant_get(variant, "$", sql_type)
    )


def parse_document(text: Column | str, schema: StructType) -> Column:
    """Parse `text` into a struct, or null unless it is exactly one JSON object matching `schema`.

    Missing fields are null and unknown fields are ignored. Integers are accepted in both double
    and string fields. An `ANY_JSON` field accepts any value.
    """
    # Detect trailing content by wrapping the text in an array, followed by a checksum sentinel. The
    # sentinel is parsed as the second element only if the text is exactly one complete value.
    checksum = xxhash64(text)
    suffix = concat(lit(',{"_checksum":'), checksum.cast("string"), lit("}]}"))
    wrapped = concat(lit('{"values":['), _rewrite_long_numbers(text, schema), suffix)
    element_schema = record(_replace_strings_with_variants(schema), _checksum=ANY_JSON)
    parsed = from_json(
        wrapped,
        record(values=ArrayType(element_schema), damaged=TEXT),
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(result: Column) -> Column:
        document = get(result["values"], 0)
        sentinel = get(result["values"], 1)
        is_well_formed = result["damaged"].isNull() & (
            sentinel["_checksum"].try_cast(LONG) == checksum
        )
        return (
            is_well_formed
            & document.isNotNull()
            & _string_fields_are_valid(document, schema)
        )

    def cast_to_schema(result: Column) -> Column:
        document = get(result["values"], 0)
        return struct(*[document[name] for name in schema.names]).cast(schema)

    # Wrap the result in a single-element array so that repeated references do not reparse the JSON.
    return get(transform(F.filter(array(parsed), is_valid), cast_to_schema), 0)


def _rewrite_long_numbers(text: Column | str, schema: StructType) -> Column:
    """Rewrite long numeric literals whose variant type would not show whether they are integers.

    Variants store integers over 38 digits as doubles, so these are quoted in string fields. They
    also drop all-zero fractions, so such numbers with 19 or more integer digits get an exponent.
    """
    fields = list(_leaf_fields(schema))

    def build_key_pattern(*types: DataType) -> str:
        names = sorted(
            {re.escape(field.name) for field in fields if field.dataType in types}
        )
        return rf'("(?:{"|".join(names) or "(?!)"})"\s*+:\s*+)'

    integer_pattern = build_key_pattern(TEXT) + r"(-?[1-9]\d{38,}+)(?![.eE])"
    zero_fraction_pattern = (
        build_key_pattern(TEXT, ANY_JSON) + r"(-?\d{19,}+\.0++)(?![\deE])"
    )
    rewritten = regexp_replace(
        regexp_replace(text, integer_pattern, '$1"$2"'), zero_fraction_pattern, "$1$2e0"
    )
    return coalesce(when(regexp_like(text, lit(r":\s*+-?\d{19}")), rewritten), text)


def _leaf_fields(schema: StructType) -> Iterator[StructField]:
    for field in schema:
        data_type = field.dataType
        while isinstance(data_type, ArrayType):
            data_type = data_type.elementType
        yield from (
            _leaf_fields(data_type) if isinstance(data_type, StructType) else [field]
        )


def _replace_strings_with_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants so their JSON types can be validated."""
    if isinstance(data_type, StructType):
        return record(
            **{
                field.name: _replace_strings_with_variants(field.dataType)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variants(data_type.elementType))
    return ANY_JSON if data_type == TEXT else data_type


def _string_fields_are_valid(value: Column, data_type: DataType) -> Column:
    """Check that every string field in `data_type` contains a JSON string, integer or null."""
    if isinstance(data_type, StructType):
        checks = [
            _string_fields_are_valid(value[field.name], field.dataType)
            for field in data_type
            if _replace_strings_with_variants(field.dataType) != field.dataType
        ]
        return reduce(operator.and_, checks, lit(True))
    if isinstance(data_type, ArrayType):
        is_valid = forall(
            value,
            lambda element: _string_fields_are_valid(element, data_type.elementType),
        )
    else:
        is_valid = has_json_type(value, "string", "integer", "null")
    return coalesce(is_valid, lit(True))


def json_record(schema: StructType, prefix: str = "") -> Column:
    """Serialize a row as a JSON object of string values keyed by column name, including nulls.

    Pass a `prefix` such as 'row.' to read the values from that struct column.
    """
    values = [
        _cast_to_string(f"{prefix}`{field.name}`", field.dataType).alias(field.name)
        for field in schema
    ]
    return to_json(struct(*values), {"ignoreNullFields": "false"})


def _cast_to_string(column: str, data_type: DataType) -> Column:
    if data_type == TIMESTAMP:
        return utc_text(column)
    return decimal_text(column) if data_type == DOUBLE else expr(f"string({column})")
