"""Inactivity alerts for publishers with an unusually long gap between messages across both subscriptions.

A publisher's mean gap is the time since its first message divided by the number of prior gaps. The streaming table
therefore stores one row per publisher and hour: the message count, the first and last timestamps, and the alerts closed
in that hour. Each hour can be evaluated from its own messages and prior totals, so no task sorts a publisher's history.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay.functions.numbers import floor_divide
from loadbay.functions.times import MICROS_PER_HOUR
from loadbay.operators.frames import cached, join_summary
from loadbay.sinks.tables import KeyedTable
from loadbay.sources.messages import packed_messages, text_messages
from loadbay.streaming.history import EventHistory
from loadbay.streaming.monitors import latest_revisions
from loadbay.streaming.runner import start, get_feed_state_folder

MIN_EARLIER_SILENCES, TIMES_USUAL = 10, 10

_HOURLY_ACTIVITY_SCHEMA = (
    "publisher string, hour bigint, times bigint, first bigint, last bigint, "
    "alerts array<struct<since: bigint, until: bigint, usual: double>>, revision string"
)


def _build_inactivity_alert(
    gap_start: Column, gap_end: Column, prior_gap_count: Column, first_seen: Column
) -> Column:
    """Return an alert struct if there are enough prior gaps and this gap exceeds the threshold, otherwise null."""
    exceeds_threshold = (gap_end - gap_start).cast(
        "decimal(20,0)"
    ) * prior_gap_count > (gap_start - first_seen).cast("decimal(20,0)") * TIMES_USUAL
    alert = F.struct(
        gap_start.alias("since"),
        gap_end.alias("until"),
        F.try_divide(gap_start - first_seen, prior_gap_count).alias("usual"),
    )
    return F.when((prior_gap_count >= MIN_EARLIER_SILENCES) & exceeds_threshold, alert)


def _evaluate_hourly_activity(
    event_times_df: DataFrame, prior_hours_df: DataFrame
) -> DataFrame:
    """Aggregate distinct event times into hourly totals and alerts, using each publisher's prior hourly totals."""
    agg_exprs = (
        F.count("*").alias("times"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )
    hourly_df = event_times_df.groupBy("publisher", "hour").agg(*agg_exprs)
    publisher_window = Window.partitionBy("publisher").orderBy("hour")
    running_totals_df = hourly_df.unionByName(
        prior_hours_df.select(hourly_df.columns)
    ).select(
        "publisher",
        "hour",
        (F.sum("times").over(publisher_window) - F.col("times")).alias("times_before"),
        F.lag("last").over(publisher_window).alias("last_before"),
        F.min("first").over(publisher_window).alias("began"),
    )
    hour_window = Window.partitionBy("publisher", "hour").orderBy("at")
    gap_start = F.coalesce(F.lag("at").over(hour_window), "last_before")
    prior_gap_count = F.col("times_before") + F.row_number().over(hour_window) - 2
    # Null publishers match no totals and raise no alerts, but their hours are kept because they advance event time.
    evaluated_df = event_times_df.join(running_totals_df, ["publisher", "hour"], "left")
    evaluated_df = evaluated_df.withColumn(
        "alert",
        _build_inactivity_alert(
            gap_start, F.col("at"), prior_gap_count, F.col("began")
        ),
    )
    return evaluated_df.groupBy("publisher", "hour").agg(
        *agg_exprs, F.collect_list("alert").alias("alerts")
    )


def _get_hourly_activity_table(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(
        spark, table, partial(latest_revisions, keys=["publisher", "hour"])
    )


def track_silences(
    spark: SparkSession,
    text_source: str,
    packed_source: str,
    table: str,
    *,
    trigger: str = "1 minute",
) -> StreamingQuery:
    """Start a query that alerts when a publisher's gap exceeds ten times the mean of its ten or more prior gaps.

    Late messages are processed by event time: the publisher's hourly rows are recomputed from that hour onward.
    """
    state_dir = get_feed_state_folder(
        spark, table, "silences", text_source, packed_source
    )
    target = _get_hourly_activity_table(spark, table)
    history = EventHistory(spark, f"{state_dir}/times", "publisher string, at bigint")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        hour = floor_divide(F.col("at"), MICROS_PER_HOUR)
        with cached(batch_df.distinct()) as deduplicated_df:
            if not (periods := history.add(deduplicated_df)):
                return
            affected_publishers_df = deduplicated_df.groupBy("publisher").agg(
                F.min(hour).alias("from_hour")
            )
            event_times_df = history.read(
                period for period in history.periods() if period >= min(periods)
            )
            event_times_df = join_summary(
                event_times_df.withColumn("hour", hour),
                affected_publishers_df,
                ["publisher"],
            ).where("hour >= from_hour")
            prior_hours_df = join_summary(
                target.read(), affected_publishers_df, ["publisher"]
            ).where("hour < from_hour")
            target.upsert(
                _evaluate_hourly_activity(
                    event_times_df.distinct(), prior_hours_df
                ).withColumn("revision", F.lit(load_id)),
                load_id,
            )

    feeds = text_messages(spark, text_source), packed_messages(spark, packed_source)
    text_df, packed_df = (
        feed.selectExpr("publisher", "unix_micros(publish_time) AS at")
        for feed in feeds
    )
    return start(
        text_df.union(packed_df),
        process_batch,
        target.table.create(StructType.fromDDL(_HOURLY_ACTIVITY_SCHEMA)),
        state_dir,
        trigger,
    )


def silence_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Return closed and open inactivity alerts. Open alerts are measured up to the latest message of any publisher."""
    hourly_df = _get_hourly_activity_table(spark, table).read()
    publisher_hours_df = hourly_df.where("publisher IS NOT NULL")
    max_event_time = hourly_df.agg(F.max("last")).scalar()
    closed_alerts_df = publisher_hours_df.select(
        "publisher",
        F.explode("alerts").alias("alert"),
        F.lit(True).alias("has_resumed"),
    )
    agg_exprs = (
        F.max("last").alias("last"),
        (F.sum("times") - 1).alias("silences"),
        F.min("first").alias("began"),
    )
    open_alerts_df = publisher_hours_df.groupBy("publisher").agg(*agg_exprs)
    open_alerts_df = open_alerts_df.select(
        "publisher",
        _build_inactivity_alert(
            F.col("last"), max_event_time, F.col("silences"), F.col("began")
        ),
        F.lit(False),
    )
    return (
        closed_alerts_df.union(open_alerts_df)
        .where("alert IS NOT NULL")
        .selectExpr(
            "publisher",
            "timestamp_micros(alert.since) AS silent_since",
            "timestamp_micros(if(has_resumed, alert.until, NULL)) AS resumed_at",
            "(alert.until - alert.since) / 1E6D AS silent_seconds",
            "alert.usual / 1E6D AS usual_seconds",
        )
    )
