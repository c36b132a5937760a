"""The stored history of source records: every version with the period in which it was valid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.quality import union_all
from ledgerloom.operators.versions import NATURAL_KEY
from ledgerloom.plans.publish import new_build_id, publish_table


def with_periods(versions: DataFrame) -> DataFrame:
    """Number the versions of each record and close each one where the next begins.

    A version is a distinct write date of a record; exact repeats count once.
    """
    in_order = Window.partitionBy(*NATURAL_KEY).orderBy("write_date")
    return (
        versions.dropDuplicates([*NATURAL_KEY, "write_date"])
        .withColumn("version", F.row_number().over(in_order))
        .withColumn("valid_from", F.col("write_date"))
        .withColumn("valid_to", F.lead("write_date").over(in_order))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def snapshot_history(
    spark: SparkSession, extracts: Mapping[str, DataFrame], series: str, database: str = "snapshots"
) -> DataFrame:
    """Add all record versions of ``extracts`` to the stored history and return its periods.

    Each table's history keeps all source columns in ``database``, under the
    table's name and ``series``, which names the landing that the extracts belong
    to.  Versions that are stored already change nothing, and a newer version
    closes the one before it.  A stopped run leaves the earlier history readable.
    """
    build_id, periods = new_build_id(), []
    for table, extract in extracts.items():
        name = f"{table}_{series}"
        if spark.catalog.tableExists(f"{database}.{name}"):
            extract = spark.table(f"{database}.{name}").select(extract.columns).union(extract)
        stored = publish_table(
            spark, with_periods(extract), name, database, build_id, partition_by=["source_company"], cluster_by=["id", "version"]
        )
        periods.append(
            stored.select(
                F.lit(table).alias("table_name"), "source_company", "id", "version", "valid_from", "valid_to", "is_current"
            )
        )
    return union_all(periods)
