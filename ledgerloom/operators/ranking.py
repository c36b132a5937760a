"""Exact ranks within groups without gathering a group into one task.

``row_number() over (partition by g order by k)`` sends each whole group to a
single task, which fails when one group (say one company) holds a large share
of the rows.  :func:`rank_within_groups` instead range-partitions the rows on
``(g, k)`` (sampled bounds, so a big group is spread over many tasks), numbers
rows inside each sorted partition, and adds the count of the group's rows in
earlier partitions.  Only a per-partition count table, one row per
(partition, group), is aggregated and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import shared_checkpoint_dir


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    size_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in its group under ``order``.

    ``order`` must make rows of a group distinct (add a unique tie-breaker),
    so the rank is exact and deterministic.  With ``size_col`` the group's
    row count is added too.  The numbered rows are checkpointed to the
    session's shared checkpoint folder so both uses of them see the same
    partitioning.
    """
    shared_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    spread = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    numbered = (
        spread
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    per_part = numbered.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_part_rows")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    per_part = per_part.withColumn("_before", F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0)))
    if size_col:
        per_part = per_part.withColumn(size_col, F.sum("_part_rows").over(whole))
    ranked = numbered.join(per_part, ["_part", *group_cols], "inner").withColumn(
        rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    )
    return ranked.drop("_part", "_pos", "_first", "_part_rows", "_before")


def running_total_within_groups(df: DataFrame, group: str, order: Sequence[str], value: str, total: str) -> DataFrame:
    """Add ``total`` = sum of ``value`` over the group's rows up to and including this one.

    Spread over tasks like :func:`rank_within_groups`.  ``group`` is one struct
    column, so that groups with a NULL field count too; ``order`` must make the
    rows of a group distinct.
    """
    shared_checkpoint_dir(df.sparkSession)
    spread = df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spread.groupBy("_part", group).agg(F.sum(value).alias("_sum"))
    before = parts.select("_part", group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    summed = spread.withColumn(total, F.sum(value).over(inside)).join(before, ["_part", group])
    return summed.withColumn(total, F.col(total) + F.col("_before")).drop("_part", "_before")
