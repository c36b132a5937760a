"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and Spark plans a
    shuffled join (adaptive execution may still broadcast it once the real
    size is measured).
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_spreading_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` so that adaptive execution can split a key that holds many rows.

    Spark splits a large join partition only when both sides are shuffled for
    the join itself.  A right side that was just grouped or deduplicated by the
    same keys is not, and one hot key then lands in one task.  A hash of the
    keys as one more join key makes Spark shuffle both sides.
    """
    mark = F.xxhash64(*keys)
    return (
        left.withColumn("_key_hash", mark)
        .join(right.withColumn("_key_hash", mark), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )
