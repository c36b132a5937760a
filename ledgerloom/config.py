"""Settings shared by the warehouse jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class WarehouseConfig:
    """Business parameters of a warehouse build.

    companies: the company codes that may appear in ``source_company``.
    vendor_location_id: stock location of vendors; moves leaving it are
        incoming, moves entering it are outgoing.
    customer_location_id / stock_location_id: customer and main stock
        locations, used by the inventory reports.
    max_broadcast_accounts: a chart of accounts with at most this many rows
        is broadcast to the ledger join; larger charts are shuffled.
    """

    companies: tuple[str, ...] = ("kestrel", "lumen", "quarry", "tundra")
    vendor_location_id: int = 8
    customer_location_id: int = 9
    stock_location_id: int = 12
    max_broadcast_accounts: int = 200_000
    sales_gap_max_pct: float = 5.0
    cogs_gap_max_variance: int = 10_000
    cogs_code_prefix: str = "5"
    segment_bands: tuple[int, int, int] = (100_000, 50_000, 10_000)


DEFAULT_CONFIG = WarehouseConfig()


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Iterative and restartable jobs cut lineage and record progress there.  The
    folder must be set by whoever starts the session; it is never invented
    here, because a machine-local folder would not survive a lost executor.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before "
            "running jobs that checkpoint"
        )
    return directory
