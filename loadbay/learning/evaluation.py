"""Holdout splits and model evaluation reports."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.sinks.tables import Table

_NUM_BUCKETS = 1024
_HOLDOUT_TOLERANCE = 0.03

log = logging.getLogger(__name__)


def build_holdout_condition(
    df: DataFrame, key_columns: list[str], fraction: float = 0.2, seed: int = 0
) -> Column:
    """Return a predicate selecting a random ``fraction`` of rows, keeping equal keys in the same split.

    Keys are hashed into buckets, which are selected until the fraction is reached. Buckets that would exceed it by
    more than the tolerance are skipped, so even a hot key covering a third of the rows does not skew the split.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *key_columns), F.lit(_NUM_BUCKETS))
    bucket_counts = sorted(df.groupBy(bucket).count().collect())
    total_rows = sum(row_count for _, row_count in bucket_counts)
    holdout_rows = 0
    last_bucket = -1
    skipped_buckets = []
    for bucket_id, row_count in bucket_counts:
        if holdout_rows >= fraction * total_rows:
            break
        if holdout_rows + row_count > (fraction + _HOLDOUT_TOLERANCE) * total_rows:
            skipped_buckets.append(bucket_id)
        else:
            holdout_rows = holdout_rows + row_count
            last_bucket = bucket_id
    return (bucket <= last_bucket) & ~bucket.isin(skipped_buckets)


def save_report(metrics: DataFrame, model: str) -> None:
    """Save a single row of metrics in the model folder and log it."""
    report_table = Table(metrics.sparkSession, f"{model}/report").replace(metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", model, report_table.read().first().asDict())


def read_report(spark: SparkSession, model: str) -> dict:
    """Read the holdout and baseline metrics from a model folder."""
    return Table(spark, f"{model}/report").read().first().asDict()
