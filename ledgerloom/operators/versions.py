"""Reducing overlapping extracts to the latest version of every record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NATURAL_KEY: tuple[str, ...] = ("source_company", "id")


def latest_version(
    df: DataFrame,
    keys: Sequence[str] = NATURAL_KEY,
    version_col: str = "write_date",
) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``version_col``.

    Rows that share the key and the version are copies, so any one of them is
    the answer.  The filter on ``row_number() = 1`` lets Spark insert a
    partial per-key limit before the shuffle, so a key repeated many times
    (even a third of the table) is cut to one row per input partition before
    it is exchanged.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(version_col).desc_nulls_last())
    return (
        df.withColumn("_version_rank", F.row_number().over(order))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
