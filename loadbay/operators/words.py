"""Tokenize free text and count words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import split_words


def explode_words(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode a text column into one row per ``word`` occurrence, retaining the ``keep`` columns."""
    return df.select(*keep, F.explode(split_words(F.col(column))).alias("word"))


def count_words(df: DataFrame, column: str) -> DataFrame:
    """Count the ``occurrences`` of each ``word``. Map-side partial aggregation prevents skew from frequent words."""
    return (
        explode_words(df, column).groupBy("word").agg(F.count("*").alias("occurrences"))
    )
