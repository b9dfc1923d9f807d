"""Forecast hourly message volume one week ahead to size the cluster that runs the loaders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.times import MICROS_PER_HOUR, periods_since_epoch
from loadbay.learning.evaluation import save_report
from loadbay.session import materialize

HOURS_PER_WEEK = 168
# Pseudo-count added to both actual and expected volume to shrink factors toward 1.
_PRIOR_MESSAGES = 20


def compute_hourly_volume(text: DataFrame, packed: DataFrame) -> DataFrame:
    """Count distinct messages (``actual``) per epoch ``hour``, zero-filling gaps between the first and last hour."""

    def count_by_hour(feed: DataFrame) -> DataFrame:
        hour = periods_since_epoch("publish_time", MICROS_PER_HOUR).alias("hour")
        return feed.groupBy(hour).agg(F.count_distinct("message_id").alias("actual"))

    counts = materialize(count_by_hour(text).unionByName(count_by_hour(packed)))
    all_hours = counts.selectExpr(
        "explode(sequence(min(hour), max(hour))) AS hour", "0L AS actual"
    )
    return (
        counts.unionByName(all_hours)
        .groupBy("hour")
        .agg(F.sum("actual").alias("actual"))
    )


def forecast_week(volumes: DataFrame, start_hour: int) -> DataFrame:
    """Return a ``forecast`` for each hour from ``start_hour`` onward, fitted only on earlier hours.

    The forecast is the product of the hour-of-day mean, a day-of-week factor and the previous week's level factor.
    """
    historical_volume = F.when(F.col("hour") < start_hour, F.col("actual"))

    def compute_smoothed_ratio(actual: Column, expected: Column) -> Column:
        return (F.coalesce(actual, F.lit(0)) + _PRIOR_MESSAGES) / (
            F.coalesce(expected, F.lit(0)) + _PRIOR_MESSAGES
        )

    hour_window = Window.partitionBy(F.expr("pmod(hour, 24)"))
    weekday_window = Window.partitionBy(F.expr("pmod(floor(hour / 24), 7)"))
    hourly_mean_df = volumes.withColumn(
        "usual", F.avg(historical_volume).over(hour_window)
    )
    weekday_factor = compute_smoothed_ratio(
        F.sum(historical_volume).over(weekday_window),
        F.sum(F.when(historical_volume.isNotNull(), F.col("usual"))).over(
            weekday_window
        ),
    )
    seasonal_df = hourly_mean_df.withColumn("usual", F.col("usual") * weekday_factor)

    last_week_df = seasonal_df.where(
        F.col("hour").between(start_hour - HOURS_PER_WEEK, start_hour - 1)
    )
    level, last_week_mean = last_week_df.agg(
        compute_smoothed_ratio(F.sum("actual"), F.sum("usual")), F.avg("actual")
    ).first()
    forecast = F.coalesce(F.col("usual") * level, F.lit(last_week_mean or 0.0))
    return seasonal_df.where(F.col("hour") >= start_hour).select(
        F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"),
        "actual",
        forecast.alias("forecast"),
    )


def backtest_volume(text: DataFrame, packed: DataFrame, model: str) -> DataFrame:
    """Backtest the forecast on the last week of both feeds, reporting its MAE against a historical-mean baseline."""
    volumes = materialize(compute_hourly_volume(text, packed))
    first_hour, last_hour = volumes.agg(F.min("hour"), F.max("hour")).first()
    start_hour = (last_hour or 0) + 1 - HOURS_PER_WEEK
    padding_df = volumes.sparkSession.range(
        start_hour, max(start_hour, first_hour or 0)
    ).selectExpr("id AS hour", "0L AS actual")
    forecast_df = forecast_week(
        volumes if first_hour is None else volumes.unionByName(padding_df), start_hour
    )
    baseline_df = volumes.where(F.col("hour") < start_hour).agg(
        F.coalesce(F.avg("actual"), F.lit(0.0))
    )
    metrics = forecast_df.withColumn("guess", baseline_df.scalar()).selectExpr(
        "avg(abs(forecast - actual)) AS mean_error",
        "avg(abs(guess - actual)) AS baseline_mean_error",
    )
    save_report(metrics, model)
    return forecast_df


def forecast_next_week(text: DataFrame, packed: DataFrame) -> DataFrame:
    """Forecast the 168 hours after the latest message across both feeds."""
    volumes = materialize(compute_hourly_volume(text, packed))
    start_hour = (volumes.agg(F.max("hour")).first()[0] or 0) + 1
    future_hours = volumes.sparkSession.range(
        start_hour, start_hour + HOURS_PER_WEEK
    ).toDF("hour")
    return forecast_week(
        volumes.unionByName(future_hours, allowMissingColumns=True), start_hour
    ).drop("actual")
