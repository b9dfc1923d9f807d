"""Conform rows to a declared schema. Rows with incompatible values are rejected rather than silently coerced."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from loadbay.functions.numbers import format_double, to_decimal, to_double, to_integer
from loadbay.operators.frames import with_fields
from loadbay.operators.orders import TABLE_COLUMNS
from loadbay.sources.schema_files import SchemaError

NUMBER_TYPES = (LongType(), DoubleType(), DecimalType(38, 9))


def validate_order_schema(schema: StructType) -> None:
    """Raise ``SchemaError`` unless all six order columns are declared as string or numeric and any others are nullable."""
    for name in TABLE_COLUMNS:
        if name not in schema.names:
            raise SchemaError(f"the schema does not declare {name}")
        if schema[name].dataType not in (StringType(), *NUMBER_TYPES):
            raise SchemaError(
                f"{name} cannot be stored as {schema[name].dataType.simpleString()}"
            )
    for field in schema:
        if field.name not in TABLE_COLUMNS and not field.nullable:
            raise SchemaError(
                f"the schema requires {field.name}, which orders do not have"
            )


def cast_from_string(text: Column, target: DataType) -> Column:
    """Cast a string to a scalar type, returning null if it cannot be parsed. Whitespace is not trimmed."""
    match target:
        case LongType():
            return to_integer(text, "bigint")
        case DoubleType():
            return to_double(text)
        case DecimalType():
            return to_decimal(
                text, target.precision - target.scale, target.scale
            ).try_cast(target)
        case BooleanType():
            return F.when(F.lower(text).isin("true", "false"), text.try_cast(target))
        case BinaryType():
            return F.try_to_binary(text, F.lit("base64"))
        case DateType():
            return F.when(
                text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast(target)
            )
        case TimestampType():
            return F.when(
                text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ].*\S)?\z"),
                text.try_cast(target),
            )
    return text


def _convert_record(
    value: Column, source: StructType, target: StructType, prefix: str
) -> tuple[Column, Column]:
    if undeclared := [
        prefix + name for name in source.names if name not in target.names
    ]:
        raise SchemaError(f"the schema does not declare {', '.join(undeclared)}")
    columns, errors = [], [F.lit(None).cast("string")]
    for field in target:
        path = prefix + field.name
        if field.name not in source.names:
            if not field.nullable:
                raise SchemaError(
                    f"the schema requires {path}, which the rows do not have"
                )
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        converted, error = _convert(
            value[field.name], source[field.name].dataType, field.dataType, path
        )
        if not field.nullable:
            error = F.when(value[field.name].isNull(), f"{path} is required").otherwise(
                error
            )
        columns.append(converted.alias(field.name))
        errors.append(error)
    return F.struct(*columns), F.coalesce(*errors)


def _convert(
    value: Column, source: DataType, target: DataType, path: str
) -> tuple[Column, Column]:
    """Return the value cast to the target type and an error message naming the column if the cast fails."""
    match source, target:
        case StructType(), StructType():
            record, error = _convert_record(value, source, target, f"{path}.")
            return F.when(value.isNotNull(), record), F.when(value.isNotNull(), error)
        case ArrayType(), ArrayType():
            items = F.transform(
                value,
                lambda item: _convert(
                    item, source.elementType, target.elementType, path
                )[0],
            )
            errors = F.transform(
                value,
                lambda item: _convert(
                    item, source.elementType, target.elementType, path
                )[1],
            )
            return items, F.get(F.array_compact(errors), 0)
        case AtomicType(), AtomicType():
            if source == target or (source == IntegerType() and target in NUMBER_TYPES):
                return value.cast(target), F.lit(None).cast("string")
            converted = cast_from_string(
                (
                    format_double(value)
                    if source == DoubleType()
                    else value.cast("string")
                ),
                target,
            )
            return converted, F.when(
                value.isNotNull() & converted.isNull(),
                f"{path} is no {target.simpleString()}",
            )
    raise SchemaError(
        f"{path} is {source.simpleString()} and cannot become {target.simpleString()}"
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the ``row`` struct to a schema and report the first invalid column in ``error``, unless already set.

    Missing nullable columns are filled with null. An undeclared column or a missing required column is a job
    configuration error rather than a data error, and raises ``SchemaError`` before any row is read.
    """
    row, error = _convert_record(F.col("given"), df.schema["row"].dataType, schema, "")
    conformed = F.struct(
        row.alias("row"), F.coalesce("earlier_error", error).alias("error")
    )
    renamed_df = df.withColumnsRenamed({"row": "given", "error": "earlier_error"})
    return with_fields(renamed_df, conformed).drop("given", "earlier_error")
