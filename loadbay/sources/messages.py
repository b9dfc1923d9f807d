"""Read subscriptions as message streams.

A source is either a folder that a broker writes Parquet files to, or ``kafka://host:port/topic``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loadbay.functions.text import decode_utf8
from loadbay.operators.dead_letters import ATTRIBUTES_TYPE
from loadbay.sources.text import NO_FILE_AGE_LIMIT_OPTIONS

_ENVELOPE_FIELDS = [
    StructField("message_id", LongType()),
    StructField("publish_time", TimestampType()),
    StructField("sent_at", TimestampType()),
    StructField("publisher", StringType()),
    StructField("attributes", ATTRIBUTES_TYPE),
]
TEXT_MESSAGE_SCHEMA = StructType([*_ENVELOPE_FIELDS, StructField("body", StringType())])
PACKED_MESSAGE_SCHEMA = StructType(
    [*_ENVELOPE_FIELDS, StructField("payload", BinaryType())]
)

_KAFKA_PREFIX = "kafka://"
_OFFSET_BITS = 48
# Limit file bytes per core in each micro-batch so that a backlog does not overload the cluster.
_BATCH_BYTES_PER_CORE = 128 << 20


def kafka_to_packed_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to binary messages. The key is the publisher; the partition and offset form the ID."""
    attributes = F.transform(
        "headers",
        lambda header: F.struct(
            header["key"].alias("key"), decode_utf8(header["value"]).alias("value")
        ),
    )
    return kafka_df.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.lit(None).cast("timestamp").alias("sent_at"),
        decode_utf8(F.col("key")).alias("publisher"),
        attributes.alias("attributes"),
        F.col("value").alias("payload"),
    )


def _read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).options(
        **NO_FILE_AGE_LIMIT_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def packed_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read a stream of messages with a binary ``payload``. Kafka requires the Spark connector on the classpath."""
    if not source.startswith(_KAFKA_PREFIX):
        return _read_folder_stream(spark, source, PACKED_MESSAGE_SCHEMA)
    servers, _, topic = source.removeprefix(_KAFKA_PREFIX).partition("/")
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return kafka_to_packed_messages(
        reader.load(subscribe=topic, includeHeaders=True, startingOffsets="earliest")
    )


def text_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read a stream of messages with ``body`` decoded to valid UTF-8 text."""
    if not source.startswith(_KAFKA_PREFIX):
        return _read_folder_stream(spark, source, TEXT_MESSAGE_SCHEMA).withColumn(
            "body", decode_utf8(F.col("body"))
        )
    return (
        packed_messages(spark, source)
        .withColumn("body", decode_utf8(F.col("payload")))
        .drop("payload")
    )
