"""Run streaming queries with exactly-once semantics for each micro-batch.

Spark replays the last batch on restart. To make writes idempotent, each batch is committed under a load ID built
from the query ID and batch ID, and tables skip loads that are already committed.
"""

import logging
from collections import Counter
from collections.abc import Callable
from hashlib import sha256

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadbay.session import defaults, is_local
from loadbay.sinks.destination import get_table_state_folder
from loadbay.sinks.tables import Table

# A trigger is a processing-time interval, or DRAIN_TRIGGER to process all available data and then stop.
DRAIN_TRIGGER = "drain"
MESSAGE_INTERVAL = "5 seconds"
FILE_INTERVAL = "30 seconds"

# State grows with the number of messages, so keep it on disk in RocksDB and upload only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

log = logging.getLogger(__name__)


def get_feed_state_folder(
    spark: SparkSession, table: str, feed: str, *sources: str
) -> str:
    """Return the folder for a feed's checkpoint and state, unique to each combination of sources and table."""
    digest = sha256(
        " ".join(source.rstrip("/") for source in sources).encode()
    ).hexdigest()
    return f"{get_table_state_folder(spark, table)}/{feed}-{digest[:12]}"


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, which a query copies from the session when it starts."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STATE_SETTINGS | shuffle_settings if is_local(spark) else _STATE_SETTINGS


def build_stream_writer(
    stream: DataFrame, state_folder: str, trigger: str
) -> DataStreamWriter:
    trigger_options = (
        {"availableNow": True}
        if trigger == DRAIN_TRIGGER
        else {"processingTime": trigger}
    )
    return stream.writeStream.option(
        "checkpointLocation", f"{state_folder}/checkpoint"
    ).trigger(**trigger_options)


def start(
    stream: DataFrame,
    commit: Callable[[DataFrame, str], object],
    table: Table,
    state_folder: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``commit(batch, load_id)`` for each uncommitted micro-batch.

    The callback must commit the load to ``table`` as its last step.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_id = f"{query_id}-{batch_id:012d}"
        if table.holds(load_id):
            # The load is already committed, but the state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            commit(batch, load_id)

    with defaults(stream.sparkSession, _get_state_settings(stream.sparkSession)):
        return (
            build_stream_writer(stream, state_folder, trigger)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )


def append_stream(
    stream: DataFrame, table: str, feed: str, trigger: str = MESSAGE_INTERVAL
) -> StreamingQuery:
    """Append a stream to a table, creating the table if needed. Feeds with different names may share a table."""
    target = Table(stream.sparkSession, table).create(stream.schema.toNullable())
    return start(
        stream,
        target.append,
        target,
        get_feed_state_folder(stream.sparkSession, table, feed),
        trigger,
    )


class Feeds:
    """Named streaming queries that run concurrently and can be stopped and restarted independently."""

    def __init__(self, **starters: Callable[[], StreamingQuery]):
        self.starters = starters
        self.queries: dict[str, StreamingQuery] = {}

    def start(self, *names: str) -> "Feeds":
        """Start the named feeds, or all feeds by default. Each resumes from its checkpoint."""
        for name in names or self.starters:
            self.queries[name] = self.starters[name]()
        return self

    def stop(self, *names: str) -> None:
        for name in names or list(self.queries):
            self.queries.pop(name).stop()

    def wait(self, restarts: int = 2) -> None:
        """Block until all feeds terminate, restarting any that fail.

        If a feed fails more than ``restarts`` times in a row with no progress in between, stop all feeds and re-raise.
        """
        failures = Counter()
        try:
            while self.queries:
                for name, query in list(self.queries.items()):
                    try:
                        if query.awaitTermination(1):
                            del self.queries[name]
                    except StreamingQueryException as error:
                        failures[name] = 1 if query.lastProgress else failures[name] + 1
                        if failures[name] > restarts:
                            raise
                        log.warning("restarting the %s feed after: %s", name, error)
                        self.start(name)
        finally:
            self.stop()
