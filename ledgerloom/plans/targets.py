"""Deploying the warehouse to a development and a production target.

Every target has schemas of its own, named by :func:`~ledgerloom.plans.publish.schema_name`,
so that a development build never touches what production reads.  Staged tables
become stored views over the extracts, marts become versioned tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.quality import union_all
from ledgerloom.operators.staging import STAGING, view_sql
from ledgerloom.plans.publish import publish_stored_view, schema_name
from ledgerloom.plans.warehouse import MARTS, Warehouse, build_warehouse
from ledgerloom.sources.extracts import extract_path
from ledgerloom.sources.schemas import source_schema

STAGING_SCHEMA = "staging"
MARTS_SCHEMA = "marts"


def extract_relation(source_dir: str, table: str) -> str:
    """The extract files of ``table`` as a relation with the declared columns and types, for a stored query."""
    path = extract_path(source_dir, table).replace("`", "``")
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in source_schema(table))
    return f"(SELECT {columns} FROM parquet.`{path}`)"


def publish_target(
    spark: SparkSession, warehouse: Warehouse, source_dir: str, target: str, default_schema: str = "public"
) -> DataFrame:
    """Publish the staged views and all marts to ``target``; one row per relation.

    ``warehouse`` reads the extracts in ``source_dir``.  After its marts have been
    published once, a further target gets a copy of the stored rows instead of
    another build, so targets published together agree.
    """
    views, tables = (schema_name(custom, default_schema, target) for custom in (STAGING_SCHEMA, MARTS_SCHEMA))
    rows = []
    for name, spec in STAGING.items():
        comment = f"Latest version of every row of {spec.table}, renamed and keyed"
        view = publish_stored_view(spark, view_sql(spec, extract_relation(source_dir, spec.table)), name, views, comment)
        counted = view.agg(F.count(F.lit(1)).alias("row_count"))
        rows.append(counted.select(F.lit(views).alias("schema_name"), F.lit(name).alias("relation"), F.lit("view").alias("kind"), "row_count"))
    built = build_warehouse(spark, warehouse, MARTS, database=tables)
    rows.append(built.select(F.lit(tables).alias("schema_name"), F.col("mart").alias("relation"), F.lit("table").alias("kind"), "row_count"))
    return union_all(rows).select(F.lit(target).alias("target"), "*")


def publish_targets(spark: SparkSession, source_dir: str, targets: Sequence[str] = ("dev", "prod")) -> DataFrame:
    """Publish to each of ``targets`` in turn and list every published relation with its rows."""
    warehouse = Warehouse.from_directory(spark, source_dir)
    return union_all([publish_target(spark, warehouse, source_dir, target) for target in targets])
