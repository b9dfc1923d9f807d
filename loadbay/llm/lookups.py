"""Broadcast lookup tables that are known to be small, to avoid shuffling the large side of a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.session import materialize

BROADCAST_BYTES = 32 << 20


def materialize_lookup_table(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most ``BROADCAST_BYTES``.

    All columns except ``text`` must be fixed-width. A larger table falls back to a shuffle join, where adaptive
    query execution handles skewed keys.
    """
    df = materialize(df)
    row_bytes = F.lit(8 * (len(df.columns) + 1)) + (
        0 if text is None else F.coalesce(F.octet_length(text), F.lit(0))
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= BROADCAST_BYTES else df
