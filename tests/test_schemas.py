import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadbay.jobs.upkeep import migrate_to_schema
from loadbay.operators.schemas import conform_to_schema
from loadbay.sinks.tables import Table
from loadbay.sources.schema_files import SchemaError, parse_schema


def make_field(name, field_type, mode="NULLABLE", **extra):
    return {"name": name, "type": field_type, "mode": mode, **extra}


def collect_conformed_rows(df, *fields):
    validated_df = df.select(F.struct("*").alias("row"), F.lit(None).alias("error"))
    return conform_to_schema(validated_df, parse_schema(json.dumps(fields))).collect()


def test_list_and_object_schema_formats_are_equivalent():
    fields = [
        make_field("id", "INT64", "REQUIRED"),
        make_field("tags", "RECORD", "REPEATED", fields=[make_field("key", "BYTES")]),
    ]
    schema = parse_schema(json.dumps(fields))
    assert schema == parse_schema(json.dumps({"fields": fields}))
    assert schema.simpleString() == "struct<id:bigint,tags:array<struct<key:binary>>>"
    assert [column.nullable for column in schema] == [False, True]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "[",
        "{}",
        "[NaN]",
        "[" * 100_000,
        json.dumps([make_field("a", "MONEY")]),
        json.dumps([make_field("a", "DATE")] * 2),
    ],
    ids=[
        "empty",
        "cut off",
        "no fields",
        "not standard",
        "too deep",
        "unknown type",
        "name twice",
    ],
)
def test_malformed_schema_files_are_rejected(text):
    with pytest.raises(SchemaError):
        parse_schema(text)


@pytest.mark.parametrize(
    ("kind", "text", "value", "unfit"),
    [
        ("NUMERIC", "0.0000000005", Decimal("1E-9"), "1E29"),
        ("BOOL", "TRUE", True, "yes"),
        ("DATE", "2024-02-29", date(2024, 2, 29), "2024-02-30"),
        ("BYTES", "aGk=", b"hi", "%"),
    ],
)
def test_casts_strings_and_reports_column_on_failure(spark, kind, text, value, unfit):
    valid, invalid = collect_conformed_rows(
        spark.createDataFrame([(text,), (unfit,)], "a string"), make_field("a", kind)
    )
    assert (valid.row.a, valid.error) == (value, None)
    assert invalid.error.startswith("a is no ")


def test_nested_and_repeated_fields_are_validated(spark):
    df = spark.createDataFrame(
        [([("1",), ("2",)],), ([("x",)],), ([(None,)],), (None,)],
        "items array<struct<n:string>>",
    )
    result = collect_conformed_rows(
        df,
        make_field(
            "items",
            "RECORD",
            "REPEATED",
            fields=[make_field("n", "INTEGER", "REQUIRED")],
        ),
    )
    assert [item.n for item in result[0].row["items"]] == [1, 2]
    assert [row.error for row in result] == [
        None,
        "items.n is no bigint",
        "items.n is required",
        None,
    ]


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ([make_field("A", "STRING")], "does not declare a"),
        (
            [make_field("a", "STRING"), make_field("b", "DATE", "REQUIRED")],
            "requires b",
        ),
    ],
)
def test_incompatible_schema_raises_schema_error(spark, fields, complaint):
    with pytest.raises(SchemaError, match=complaint):
        collect_conformed_rows(spark.sql("SELECT 'x' AS a"), *fields)


def test_migration_quarantines_invalid_rows_and_reports_failing_column(spark, tmp_path):
    (tmp_path / "schema.json").write_text(
        json.dumps([make_field("id", "STRING", "REQUIRED"), make_field("n", "INTEGER")])
    )
    df = spark.createDataFrame(
        [("a", "1"), (None, "2"), ("c", "3.5")], "id string, n string"
    )
    table = migrate_to_schema(df, f"{tmp_path}/schema.json", f"{tmp_path}/typed")
    assert table.read().collect() == [("a", 1)]
    errors_df = Table(spark, f"{tmp_path}/typed_errors").read()
    assert sorted(errors_df.select("errorMessage", "payloadString").collect()) == [
        ("id is required", '{"id":null,"n":"2"}'),
        ("n is no bigint", '{"id":"c","n":"3.5"}'),
    ]
