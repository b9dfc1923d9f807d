"""Entry points for word counts over the document collection."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs.exports import write_word_counts
from loadbay.reports.sketches import find_frequent_words
from loadbay.sources.snapshot import Snapshot
from loadbay.sources.text import read_lines


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' word counts to text files and read them back."""
    snapshot = Snapshot(spark, folder)
    write_word_counts(
        spark, snapshot.restore_text("documents", "text"), snapshot.scratch("counts")
    )
    return read_lines(spark, snapshot.scratch("counts")).selectExpr(
        "substring_index(line_text, ': ', 1) AS word",
        "bigint(substring_index(line_text, ': ', -1)) AS occurrences",
    )


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words with an estimated frequency of at least 0.1%, without counting the whole vocabulary."""
    return find_frequent_words(Snapshot(spark, folder).table("documents"), "text")
