"""Parse JSON schema files that define the columns of a destination table."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loadbay.storage import Location

# Type names and modes supported in schema files.
_SCALAR_TYPES = {
    "STRING": StringType(),
    "BYTES": BinaryType(),
    "INTEGER": LongType(),
    "INT64": LongType(),
    "FLOAT": DoubleType(),
    "FLOAT64": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
}
_RECORD_TYPES = ("RECORD", "STRUCT")
_MODES = ("NULLABLE", "REQUIRED", "REPEATED")


class SchemaError(ValueError):
    """Raised when a schema is malformed or incompatible with the data or the target table."""


def _parse_field(field_spec: object) -> StructField:
    if (
        not isinstance(field_spec, dict)
        or not isinstance(field_spec.get("name"), str)
        or not field_spec["name"]
    ):
        raise SchemaError(f"a field needs a name: {field_spec!r}")
    name = field_spec["name"]
    type_name = field_spec.get("type")
    mode = field_spec.get("mode", "NULLABLE")
    if mode not in _MODES:
        raise SchemaError(f"{name} has the unknown mode {mode!r}")
    if type_name not in (*_SCALAR_TYPES, *_RECORD_TYPES):
        raise SchemaError(f"{name} has the unknown type {type_name!r}")
    data_type = (
        _parse_record(field_spec.get("fields"))
        if type_name in _RECORD_TYPES
        else _SCALAR_TYPES[type_name]
    )
    return StructField(
        name,
        ArrayType(data_type) if mode == "REPEATED" else data_type,
        mode != "REQUIRED",
    )


def _parse_record(field_specs: object) -> StructType:
    if not isinstance(field_specs, list):
        raise SchemaError("expected a list of fields")
    schema = StructType([_parse_field(field_spec) for field_spec in field_specs])
    if len(set(schema.names)) < len(schema):
        raise SchemaError(f"a name is used twice among {', '.join(schema.names)}")
    return schema


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_schema(schema_json: str) -> StructType:
    """Parse a schema from a JSON list of fields, or from an object with that list under ``fields``."""
    try:
        document = json.loads(schema_json, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError) as error:
        raise SchemaError(f"the schema is not JSON: {error}") from error
    return _parse_record(
        document.get("fields") if isinstance(document, dict) else document
    )


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    location = Location(spark, path)
    if not location.exists():
        raise SchemaError(f"there is no schema file at {path}")
    return parse_schema(location.read_text())
