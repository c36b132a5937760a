"""Checks on raw extracts before staging: row validity, duplicates, schema drift."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.extracts import file_schemas
from ledgerloom.sources.schemas import SOURCE_SCHEMAS


def rejection_reason(companies: Iterable[str]) -> Column:
    """Why a raw row cannot be staged, or NULL when it can."""
    allowed = list(companies)
    return (
        F.when(F.col("id").isNull(), F.lit("id is NULL"))
        .when(F.col("source_company").isNull(), F.lit("source_company is NULL"))
        .when(~F.col("source_company").isin(*allowed), F.lit("unknown source_company"))
        .when(F.col("create_date").isNull(), F.lit("create_date is NULL"))
        .when(F.col("write_date").isNull(), F.lit("write_date is NULL"))
    )


def split_valid(df: DataFrame, companies: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, rejected rows with a ``reason`` column)."""
    flagged = df.withColumn("reason", rejection_reason(companies))
    accepted = flagged.where(F.col("reason").isNull()).drop("reason")
    rejected = flagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def validate_extracts(
    extracts: Mapping[str, DataFrame], companies: Iterable[str], quarantine_dir: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Quarantine rows that cannot be staged and count rows per table and company.

    Rejected rows are written to ``quarantine_dir/table_name=<table>`` with
    their reason; the accepted frames are returned unchanged for staging.
    The summary has ``table_name, source_company, rows_read,
    rows_quarantined, rows_accepted`` (NULL companies grouped together).
    """
    allowed = list(companies)
    accepted: dict[str, DataFrame] = {}
    summaries = []
    for table, df in extracts.items():
        good, bad = split_valid(df, allowed)
        bad.write.mode("errorifexists").parquet(f"{quarantine_dir.rstrip('/')}/table_name={table}")
        accepted[table] = good
        summaries.append(
            df.withColumn("_bad", rejection_reason(allowed).isNotNull())
            .groupBy("source_company")
            .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("_bad").alias("rows_quarantined"))
            .select(
                F.lit(table).alias("table_name"),
                "source_company",
                "rows_read",
                "rows_quarantined",
                (F.col("rows_read") - F.col("rows_quarantined")).alias("rows_accepted"),
            )
        )
    return accepted, reduce(DataFrame.unionByName, summaries)


def duplicate_profile(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys, exact repeats and superseded versions per table and company.

    Whole rows are first counted per distinct row (partial aggregation folds
    repeated copies before the shuffle), then summarized per company, so
    ``rows = distinct_keys + exact_repeats + superseded_versions``.
    """
    parts = []
    for table, df in extracts.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.groupBy("source_company")
            .agg(
                F.sum("_copies").alias("rows"),
                F.count(F.lit(1)).alias("_distinct_rows"),
                F.countDistinct(F.struct("id")).alias("distinct_keys"),
            )
            .select(
                F.lit(table).alias("table_name"),
                "source_company",
                F.col("rows").cast("bigint").alias("rows"),
                "distinct_keys",
                (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_repeats"),
                (F.col("_distinct_rows") - F.col("distinct_keys")).cast("bigint").alias("superseded_versions"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("declared_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
    ]
)


def schema_differences(table: str, found: T.StructType, declared: T.StructType | None = None) -> list[tuple]:
    """Missing, extra and retyped columns of one extract, compared by exact name."""
    declared = declared or SOURCE_SCHEMAS[table]
    have = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    rows = []
    for name, dtype in want.items():
        if name not in have:
            rows.append((table, name, "missing", dtype.simpleString(), None))
        elif have[name] != dtype:
            rows.append((table, name, "type", dtype.simpleString(), have[name].simpleString()))
    for name, dtype in have.items():
        if name not in want:
            rows.append((table, name, "extra", None, dtype.simpleString()))
    return rows


def schema_drift(spark: SparkSession, raw_frames: Mapping[str, DataFrame]) -> DataFrame:
    """Schema differences of every file of every extract, each difference once.

    Only the file footers are consulted; no data is scanned.
    """
    rows = []
    for table, df in raw_frames.items():
        found = [row for schema in file_schemas(df) for row in schema_differences(table, schema)]
        rows.extend(dict.fromkeys(found))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)
