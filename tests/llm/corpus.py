"""Synthetic text generation and helpers for the corpus operator tests."""

import random
import re

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ko mi na ru se ha yo ki lo pe".split(),
    "bb": "sch ung ei ber zt ver lich ä ach en".split(),
    "cc": "ции на ов ст ра ко ли де му".split(),
}


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(f"{seed}{language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_df(spark, rows, schema_ddl, partitions=3):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def texts(spark, values, partitions=3):
    return create_df(spark, enumerate(values), "doc_id bigint, text string", partitions)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row[0])


def find_plan_nodes(df, pattern):
    return re.findall(pattern, df._jdf.queryExecution().executedPlan().toString())
