"""Plans for the dead-letter table written by previous loads."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs import upkeep
from loadbay.learning.error_groups import group_by_cause
from loadbay.reports import errors as reports
from loadbay.sources.snapshot import Snapshot


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess the dead-letter table, then load and return the recovered orders."""
    snapshot = Snapshot(spark, folder)
    return upkeep.replay_dead_letters(snapshot.errors(), snapshot.scratch("orders"))


def dead_letter_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise failures by day, error type and client version to help prioritise fixes."""
    return reports.triage(Snapshot(spark, folder).errors())


def poison_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Find payloads that repeatedly fail on retry so they can be blocked."""
    return reports.poison_payloads(Snapshot(spark, folder).errors())


def learn_error_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each failure a likely root cause, even if its error message is missing."""
    return group_by_cause(Snapshot(spark, folder).errors())
