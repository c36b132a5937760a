"""Publishing staged views and mart tables.

A mart is never overwritten in place.  Each build writes a new table version
``<name>__v<build>``; only after the write has committed is the view
``<name>`` repointed to it.  A failed or stopped build therefore leaves the
previous version readable, and rerunning a build writes a fresh, identical
version.  Superseded versions are left for the operator's retention policy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def new_build_id() -> str:
    """A sortable, unique build identifier."""
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S") + uuid.uuid4().hex[:8]


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def schema_name(custom: str | None, default: str, target: str = "dev") -> str:
    """Where a published object lives.

    No custom name: the default schema.  On the ``prod`` target: the custom
    name itself.  Elsewhere: ``<default>_<custom>``, so development builds
    never overwrite production marts.  Names are trimmed.
    """
    if custom is None or not custom.strip():
        return default
    if target == "prod":
        return custom.strip()
    return f"{default}_{custom.strip()}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staged result to SQL users as the session view ``name``."""
    df.createOrReplaceTempView(_check_name(name))
    return df


def publish_stored_view(spark: SparkSession, query: str, name: str, database: str, comment: str = "") -> DataFrame:
    """Store ``query`` as the view ``database.name``, which every session can read."""
    _check_name(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(database)}")
    described = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} COMMENT '{described}' AS {query}")
    return spark.table(f"{database}.{name}")


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    database: str = "marts",
    build_id: str | None = None,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
    comment: str | None = None,
    laid_out: bool = False,
) -> DataFrame:
    """Write ``df`` as a new version of mart ``database.name`` and repoint the view.

    ``partition_by`` lays the files out in folders (for partition pruning).
    Rows are rebalanced on the partition columns before writing: adaptive
    execution sizes the write tasks from the measured shuffle, splitting a
    hot partition value (say one company holding a third of the rows) across
    several tasks and merging small ones, without an extra pass over the
    data.  Within each task rows are sorted by the partition columns and
    ``cluster_by``, so files carry tight min/max statistics for those
    columns.  ``options`` are Parquet writer options (for example a bloom
    filter on a lookup key); unless they say otherwise, files are
    compressed with zstd, because hashed keys take less space with it than with snappy; ``comment`` becomes the view's catalog
    description.  ``laid_out`` says that ``df`` reads a table stored in this
    very layout: its rows are then copied file by file, without a shuffle.
    Returns the published view.
    """
    _check_name(name)
    _check_name(database)
    build_id = build_id or new_build_id()
    version = f"{name}__v{build_id}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    columns = df.columns
    out = df
    order = [*partition_by, *[c for c in cluster_by if c not in partition_by]]
    if order:
        out = (out if laid_out else out.hint("rebalance", *partition_by)).sortWithinPartitions(*order)
    writer = out.write.format("parquet").mode("errorifexists").options(**{"compression": "zstd", **(options or {})})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{database}.{version}")
    select_list = ", ".join(f"`{c}`" for c in columns)
    described = " COMMENT '" + comment.replace("'", "''") + "'" if comment else ""
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{name}{described} AS SELECT {select_list} FROM {database}.{version}"
    )
    return spark.table(f"{database}.{name}")
