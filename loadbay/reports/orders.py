"""Reports on the all-string order table and on the exports that feed it."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from loadbay.functions.numbers import (
    MONEY_TOTAL_TYPE,
    ratio,
    to_double,
    to_money,
    total,
)
from loadbay.functions.text import ascii_lower
from loadbay.operators.json_objects import index_of, literal_at, with_members
from loadbay.operators.merges import compare_row_counts
from loadbay.operators.orders import (
    FIELDS,
    FILE_KEYS,
    TABLE_COLUMNS,
    parse_file_lines,
    to_table_rows,
    filter_valid,
)
from loadbay.operators.schemas import (
    NUMBER_TYPES,
    validate_order_schema,
    cast_from_string,
)
from loadbay.sources.schema_files import SchemaError, parse_schema


def order_totals(orders: DataFrame) -> DataFrame:
    """Return one row per order with exact monetary totals and a loss flag. Rows with a null id are excluded."""
    per_category = (
        orders.where("order_id IS NOT NULL")
        .groupBy("order_id", "category")
        .agg(
            F.count("*").alias("lines"),
            *(
                F.sum(to_money(F.col(name))).alias(name)
                for name in ("amount", "profit")
            ),
        )
    )
    return (
        per_category.groupBy("order_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("category").alias("categories"),
            *(
                F.sum(name).cast(MONEY_TOTAL_TYPE).alias(name)
                for name in ("amount", "profit")
            ),
        )
        .withColumn("at_loss", F.coalesce(F.col("profit") < 0, F.lit(False)))
    )


def category_rollup(orders: DataFrame) -> DataFrame:
    """Roll up amount, profit and margin by sub-category (``depth`` 2), by category (1) and overall (0).

    The sums include only rows where both amount and profit are valid monetary values, to avoid biasing the margin.
    """
    typed_orders = orders.withColumns(
        {name: to_money(F.col(name)) for name in ("amount", "profit")}
    )
    is_priced = F.isnotnull("amount") & F.isnotnull("profit")
    per_sub_category = typed_orders.groupBy("category", "sub_category").agg(
        F.count("*").alias("lines"),
        F.count_if(is_priced).alias("priced_lines"),
        *(
            F.sum(F.when(is_priced, F.col(name))).alias(name)
            for name in ("amount", "profit")
        ),
    )
    # Roll up the aggregates instead of the raw rows. A placeholder row ensures a grand total even for an empty table.
    levels = "stack(3, 2, category, sub_category, 1, category, NULL, 0, NULL, NULL) AS (depth, category, sub_category)"
    placeholder_total = orders.sparkSession.sql("SELECT 0 AS depth")
    return (
        per_sub_category.selectExpr(levels, "lines", "priced_lines", "amount", "profit")
        .unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("depth", "category", "sub_category")
        .agg(
            *(total(name).alias(name) for name in ("lines", "priced_lines")),
            *(
                total(name).cast(MONEY_TOTAL_TYPE).alias(name)
                for name in ("amount", "profit")
            ),
        )
        .withColumn("margin", ratio(F.col("profit"), F.col("amount")))
    )


def column_profile(orders: DataFrame) -> DataFrame:
    """Profile each order column in one table scan: null, empty, numeric and distinct counts, extremes and mode."""
    unpivoted = orders.select(*FIELDS).unpivot([], list(FIELDS), "column_name", "value")
    # Add a zero count per column so that all six rows are returned even for an empty table.
    column_names = F.explode(F.lit(list(FIELDS)))
    zero_counts = orders.sparkSession.sql("SELECT 0L AS count").withColumn(
        "column_name", column_names
    )
    value_counts = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )

    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value))
    )
    return (
        value_counts.withColumn("number", to_double(value))
        .groupBy("column_name")
        .agg(
            total(F.when(value.isNull(), count)).alias("nulls"),
            total(F.when(value == "", count)).alias("empties"),
            total(F.when(F.isnotnull("number"), count)).alias("numerics"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rank"]).alias("top_count"),
        )
    )


def _serialize_order_values(df: DataFrame) -> DataFrame:
    """Serialize all fields except ``order_id`` into one string, which is much smaller to shuffle than five columns.

    Commas are escaped and nulls use a sentinel, so two strings are equal only if all their fields are.
    """

    def escape_field(name: str) -> Column:
        escaped = F.replace(
            F.replace(name, F.lit("\\"), F.lit(r"\\")), F.lit(","), F.lit(r"\,")
        )
        return F.coalesce(escaped, F.lit(r"\N"))

    return df.select(
        "order_id", F.concat_ws(",", *map(escape_field, FIELDS[1:])).alias("values")
    )


def reload_diff(orders: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Report whether reloading the table from an export would add, remove, change or keep each order.

    Existing rows are counted by id only. Only those that could be unchanged are compared with the export.
    """
    existing = orders.select(*FIELDS)
    incoming = to_table_rows(parse_file_lines(export_lines)).toDF(*FIELDS)
    # A reload writes monetary values with a decimal point, so rows without one (e.g. from messages) cannot match.
    match_candidates = existing.where(
        F.col("amount").contains(".") & F.col("profit").contains(".")
    )
    reload_counts = (
        compare_row_counts(
            _serialize_order_values(match_candidates), _serialize_order_values(incoming)
        )
        .where("new_rows > 0")
        .select(
            "order_id", "new_rows", F.least("old_rows", "new_rows").alias("kept_rows")
        )
    )
    status = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(F.greatest("old_rows", "new_rows") == F.col("kept_rows"), "same")
        .otherwise("changed")
    )
    return (
        existing.select("order_id", F.lit(1).alias("old_rows"))
        .unionByName(reload_counts, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *(total(name).alias(name) for name in ("old_rows", "new_rows", "kept_rows"))
        )
        .withColumn("status", status)
    )


def silent_defaults(export_lines: DataFrame) -> DataFrame:
    """Count how often each field of a valid file record is set, null, missing, or missing due to a key case mismatch."""
    records = with_members(
        filter_valid(parse_file_lines(export_lines)).select("line_text")
    ).select(*(literal_at(index_of(key)).alias(key) for key in FILE_KEYS), "keys")

    def build_field_counts(key: str) -> Column:
        literal = F.col(key)
        is_miscased = F.exists(
            "keys", lambda record_key: ascii_lower(record_key) == key.lower()
        )
        return F.struct(
            F.lit(key).alias("field_name"),
            F.count_if(literal != "null").alias("given"),
            F.count_if(literal == "null").alias("nulls"),
            F.count_if(literal.isNull()).alias("missing"),
            F.count_if(F.when(literal.isNull(), is_miscased)).alias("miscased"),
        )

    return records.agg(
        F.array(*map(build_field_counts, FILE_KEYS)).alias("fields")
    ).select(F.inline("fields"))


# Constraints a schema can place on a column: NOT NULL (represented by None) or a numeric type.
_COLUMN_CONSTRAINTS = [
    (name, constraint) for name in TABLE_COLUMNS for constraint in (None, *NUMBER_TYPES)
]


def _evaluate_schema(schema_text: str) -> tuple[str, int | None]:
    """Return a schema file's verdict and, if it is usable, a bitmask of the ``_COLUMN_CONSTRAINTS`` it enforces."""
    verdict = "malformed"
    try:
        schema = parse_schema(schema_text)
        verdict = "mismatch"
        validate_order_schema(schema)
    except SchemaError:
        return verdict, None
    enforced_flags = (
        (
            not schema[name].nullable
            if constraint is None
            else schema[name].dataType == constraint
        )
        for name, constraint in _COLUMN_CONSTRAINTS
    )
    return "usable", sum(
        1 << bit for bit, is_enforced in enumerate(enforced_flags) if is_enforced
    )


def evaluate_candidate_schemas(schema_files: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each candidate schema's ``verdict`` and, if usable, how many existing rows it would accept and reject.

    The orders are scanned once regardless of the number of candidates: each row is reduced to a bitmask of the
    constraints it violates. A column has five possible outcomes, so a candidate is checked against at most 5**6 masks.
    """

    @F.arrow_udf("verdict string, demands int")
    def evaluate_schema_udf(schema_texts: pa.Array) -> pa.Array:
        results = [_evaluate_schema(text) for text in schema_texts.to_pylist()]
        return pa.array(
            results, pa.struct({"verdict": pa.string(), "demands": pa.int32()})
        )

    def violates_constraint(name: str, constraint: DataType | None) -> Column:
        value = F.col(name)
        return (
            value.isNull()
            if constraint is None
            else value.isNotNull() & cast_from_string(value, constraint).isNull()
        )

    violation_mask = sum(
        violates_constraint(*constraint).cast("int") * (1 << bit)
        for bit, constraint in enumerate(_COLUMN_CONSTRAINTS)
    )
    histogram = (
        orders.groupBy(violation_mask.alias("failed"))
        .count()
        .agg(F.collect_list(F.struct("failed", "count")))
    )
    row_count_template = "aggregate(histogram, 0L, (rows, kind) -> rows + if((kind.failed & demands) {} 0, kind.count, 0))"
    return (
        schema_files.select(
            "file_path",
            evaluate_schema_udf("schema_text").alias("judged"),
            histogram.scalar().alias("histogram"),
        )
        .select("file_path", "judged.*", "histogram")
        .selectExpr(
            "file_path",
            "verdict",
            f"if(verdict = 'usable', {row_count_template.format('=')}, NULL) AS accepted_rows",
            f"if(verdict = 'usable', {row_count_template.format('!=')}, NULL) AS rejected_rows",
        )
    )
