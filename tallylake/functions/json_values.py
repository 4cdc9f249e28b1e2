"""Strict JSON parsing using Spark's variant type.

`from_json` coerces numbers to strings, does not distinguish missing fields from nulls, and drops
fields that are not in the schema. CDC parsing must detect all three cases, so an object is
represented as a map from field name to variant and each value is type-checked before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_MAP_TYPE = "map<string,variant>"


def parse_framed_json(raw_json: Column) -> Column:
    """Wrap a JSON string in the array `[<json>, <hash of json>]` and parse it as a variant.

    Spark's parser stops after the first complete value and ignores trailing content. Inside the array,
    trailing content either causes a syntax error or displaces the hash; see `extract_framed_object`.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["),
            raw_json,
            F.lit(","),
            F.xxhash64(raw_json).cast("string"),
            F.lit("]"),
        )
    )


def extract_framed_object(framed_json: Column, raw_json: Column) -> Column:
    """Extract the field map from `parse_framed_json` output; null unless the input is exactly one JSON object."""
    hash_matches = F.try_variant_get(framed_json, "$[1]", "bigint") == F.xxhash64(
        raw_json
    )
    return F.when(hash_matches, F.try_variant_get(framed_json, "$[0]", _FIELD_MAP_TYPE))


def extract_object_fields(value: Column) -> Column:
    """Return the field map of a JSON value, or null if it is not an object."""
    return value.try_cast(_FIELD_MAP_TYPE)


def fields_to_json(fields: Column) -> Column:
    """Serialize a field map to JSON so that types round-trip. Plain `to_json` would write 5.0 as 5."""

    def preserve_decimal_point(_: Column, value: Column) -> Column:
        is_integral_decimal = (
            F.schema_of_variant(value).like("DECIMAL(%,0)")
            & value.try_cast("bigint").isNotNull()
        )
        return F.when(
            is_integral_decimal, value.try_cast("double").cast("variant")
        ).otherwise(value)

    return F.to_json(F.transform_values(fields, preserve_decimal_point))


def json_type(value: Column) -> Column:
    """Return the JSON type name (array, boolean, number, object or string), or null for a JSON null."""
    type_name = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    return F.when(_is_number(value), "number").when(
        ~F.is_variant_null(value), type_name
    )


def extract_typed_value(value: Column, sql_type: str) -> Column:
    """Cast the value to bigint, double, string or boolean; null if its JSON type does not match."""
    if sql_type not in ("bigint", "double", "string", "boolean"):
        raise ValueError(f"JSON has no values of type {sql_type}")
    type_matches = (
        _is_number(value)
        if sql_type == "double"
        else F.schema_of_variant(value) == sql_type.upper()
    )
    return F.when(type_matches, value.try_cast(sql_type))


def _is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
