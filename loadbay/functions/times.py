"""UTC days and hours that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.numbers import floor_divide

# Lengths of time in microseconds, the resolution of a timestamp.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def periods_since_epoch(instant: Column | str, length: int) -> Column:
    """How many whole periods of ``length`` microseconds lie between the epoch and an instant."""
    return floor_divide(F.unix_micros(instant), length)


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        periods_since_epoch(instant, MICROS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    return F.timestamp_micros(
        periods_since_epoch(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def is_late(sent_at: Column | str, publish_time: Column | str) -> Column:
    """Whether a message reached the broker over an hour after it was sent. Without a sending time it did not."""
    return F.coalesce(
        F.unix_micros(publish_time) - F.unix_micros(sent_at) > MICROS_PER_HOUR,
        F.lit(False),
    )
