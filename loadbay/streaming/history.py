"""Event history for a stream, partitioned by time so that a batch reads only the partitions it needs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.numbers import floor_divide
from loadbay.functions.times import MICROS_PER_HOUR
from loadbay.storage import Location

PARTITION_INTERVAL = 6 * MICROS_PER_HOUR


class EventHistory:
    """A set of events with an event time ``at`` in microseconds, partitioned by period.

    A replayed batch appends its rows again. Duplicates are harmless under set semantics, so no commit is needed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.location = Location(spark, path)
        self.schema = schema

    def add(self, events: DataFrame) -> list[int]:
        """Append events and return the periods they were written to."""
        events = events.withColumn(
            "period", floor_divide(F.col("at"), PARTITION_INTERVAL)
        )
        periods = [row.period for row in events.select("period").distinct().collect()]
        # A backlog has many small partitions, which adaptive query execution would coalesce into one write task.
        parallelism = self.location.spark.sparkContext.defaultParallelism
        balanced = (
            events.repartition(parallelism, "period")
            if len(periods) > parallelism
            else events.hint("rebalance", "period")
        )
        balanced.write.parquet(self.location.path, "append", partitionBy="period")
        return periods

    def periods(self) -> list[int]:
        return [
            int(name.removeprefix("period="))
            for name in self.location.names("period=*")
        ]

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the events in the given periods. The result may contain duplicates."""
        paths = [
            f"{self.location.path}/period={period}"
            for period in set(periods).intersection(self.periods())
        ]
        return self.location.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
