"""Small invented extracts for unit tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

STAMP = dt.datetime(2024, 2, 1, 12, 0, 0)


def extract(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw extract with the declared schema; unlisted columns are NULL."""
    schema = SOURCE_SCHEMAS[table]
    defaults = {"create_date": STAMP, "write_date": STAMP}
    data = [tuple({**defaults, **row}.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def extracts(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """All nine extracts, empty unless given."""
    return {t: extract(spark, t, tables.get(t, [])) for t in SOURCE_TABLES}
