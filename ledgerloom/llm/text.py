"""Reading text columns inside tasks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

from ledgerloom.config import shared_checkpoint_dir

#: Bytes of an Arrow batch.  Spark counts 10,000 rows, which is too much for long texts.
BATCH_BYTES = 8 << 20


def prepare_session(spark: SparkSession) -> None:
    """What jobs over whole texts need of a session: the shared checkpoint folder and small Arrow batches."""
    shared_checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def utf8_values(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null becomes the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def str_values(column: pa.Array) -> list[str]:
    """The texts of a string column; null becomes the empty text."""
    return [value or "" for value in column.to_pylist()]
