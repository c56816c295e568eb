"""Typed access to JSON stored as VARIANT.

Providers and loaders both distinguish between a missing key, a null and a value of the wrong type.
`from_json` would turn all three into null; a VARIANT is SQL null only when the key is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    schema_of_variant,
    try_variant_get,
    when,
)


def json_field(record: Column, key: str, data_type: str = "variant") -> Column:
    """Extract a field from a JSON object as `data_type`; return SQL null if it is missing or cannot be cast."""
    return try_variant_get(record, f"$.{key}", data_type)


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object. Only objects can be cast to a struct, regardless of their keys."""
    return value.try_cast("struct<any_key:string>").isNotNull()


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def default_if_absent(value: Column, typed_value: Column, default: int | str) -> Column:
    """Return `default` if the key is missing, otherwise `typed_value`. The default does not apply to a JSON null."""
    return when(value.isNull(), default).otherwise(typed_value)


def is_type_mismatch(value: Column, typed_value: Column) -> Column:
    """Check whether a present, non-null value became null when converted to `typed_value`."""
    return typed_value.isNull() & value.isNotNull() & ~is_variant_null(value)


def to_json_type(type_name: Column) -> Column:
    """Map a `schema_of_variant` result to 'null', 'string', 'boolean', 'nested' or 'number'."""
    return (
        when(type_name == "VOID", "null")
        .when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name.startswith("OBJECT") | type_name.startswith("ARRAY"), "nested")
        .otherwise("number")
    )
