"""Export of whole fiscal years for auditors.

Every company and fiscal year is a file set: the ledger lines, and the accounts and
partners that they name.  Files are JSON lines, which keep line breaks, quotes and
Unicode of every text.  Control totals are taken from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.versions import latest_version

FILE_SET = ("source_company", "fiscal_year")


def _write(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` in one folder per file set and return them as read from there."""
    # Large file sets are split among tasks and small ones don't get a file from every task.
    rows.hint("rebalance", *FILE_SET).write.partitionBy(*FILE_SET).json(path, compression="gzip")
    return spark.read.schema(rows.schema).json(path)


def export_for_audit(spark: SparkSession, ledger: DataFrame, accounts: DataFrame, partners: DataFrame, path: str) -> DataFrame:
    """Write all file sets below the new folder ``path`` and return the control totals of each.

    ``accounts`` and ``partners`` are raw extracts; their latest versions are
    exported, deprecated and archived ones included.  Ids on ledger lines without
    any record are counted as missing.  The time of the build is left out, so that
    a repeated export holds the same rows.
    """
    lines = _write(spark, ledger.drop("loaded_at"), f"{path}/lines")
    totals = lines.groupBy(*FILE_SET).agg(
        F.countDistinct("move_id").alias("entries"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("debit").cast("decimal(38,2)").alias("total_debit"),
        F.sum("credit").cast("decimal(38,2)").alias("total_credit"),
    )
    for name, key, records in (("accounts", "account_id", accounts), ("partners", "partner_id", partners)):
        used = lines.where(F.col(key).isNotNull()).select(*FILE_SET, F.col(key).alias("id")).distinct()
        written = _write(spark, used.join(latest_version(records), ["source_company", "id"]), f"{path}/{name}")
        for counted, column in ((used, name), (written, f"written_{name}")):
            totals = totals.join(counted.groupBy(*FILE_SET).agg(F.count(F.lit(1)).alias(column)), list(FILE_SET), "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return totals.select(
        "source_company",
        F.col("fiscal_year").cast("int"),
        "entries",
        "lines",
        "total_debit",
        "total_credit",
        number("accounts").alias("accounts"),
        number("partners").alias("partners"),
        (number("accounts") - number("written_accounts")).alias("missing_accounts"),
        (number("partners") - number("written_partners")).alias("missing_partners"),
    )
