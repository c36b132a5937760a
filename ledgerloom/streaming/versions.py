"""Streams of record versions folded into stored current-version tables.

A stream of raw rows (an extract landing folder that receives new files) is
read with the table's declared schema.  Each micro-batch is merged into a
:class:`~ledgerloom.plans.incremental.VersionStore` under the batch's epoch
id and the checkpoint's own id, so a replayed epoch after a restart is skipped or finished, never
applied twice: the sink has an exactly-once effect.  Late rows (an older
version arriving after a newer one) lose to the stored newer version.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import shared_checkpoint_dir
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.periods import month_start
from ledgerloom.operators.versions import latest_version
from ledgerloom.plans.incremental import Rollup, VersionStore, current_rows, current_totals, merge_batch
from ledgerloom.sources.schemas import source_schema


def stream_into_store(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    store: VersionStore,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> None:
    """Run the stream over everything in ``landing_dir`` now, then stop.

    ``availableNow`` processes the backlog in micro-batches of
    ``files_per_batch`` files and returns; rerunning with the same checkpoint
    continues where the last run stopped.
    """
    stream = (
        spark.readStream.schema(source_schema(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )

    def fold(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, store, batch, f"{stream_identity(spark, checkpoint_dir)}-epoch-{epoch_id:09d}")

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_identity(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the stream when its checkpoint was made.

    Epochs are numbered per checkpoint.  With this id in a batch's name, a new
    checkpoint on an existing store never passes for batches already applied.
    """
    return json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]


def ledger_line_store(path: str, buckets: int = 16) -> VersionStore:
    """Store of the current version of every journal line."""
    return VersionStore(path, buckets=buckets)


def ledger_stream_upsert(
    spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Current version of every journal line after draining the line stream."""
    store = ledger_line_store(store_dir)
    stream_into_store(spark, landing_dir, "account_move_line", store, checkpoint_dir, files_per_batch)
    return current_rows(spark, store)


def trial_balance_rollup(posted_headers: DataFrame) -> Rollup:
    """Monthly account totals of lines that are posted and whose header is posted."""
    # Shuffled, because a broadcast would send the headers through the driver for every batch.
    headers = posted_headers.select("source_company", F.col("move_id")).hint("shuffle_hash")

    def contribution(lines: DataFrame) -> DataFrame:
        posted = lines.where(F.col("parent_state") == "posted").join(headers, ["source_company", "move_id"], "left_semi")
        return posted.select(
            "source_company",
            month_start("date").alias("posting_month"),
            surrogate_key("source_company", "account_id").alias("account_key"),
            "debit",
            "credit",
            "balance",
        )

    return Rollup(
        contribution,
        ("source_company", "posting_month", "account_key"),
        (("debit", "decimal(28,2)"), ("credit", "decimal(28,2)"), ("balance", "decimal(28,2)")),
    )


def streaming_trial_balance(
    spark: SparkSession,
    landing_dir: str,
    raw_headers: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Monthly account totals kept current while journal lines stream in.

    Headers are a table: the latest version of every header, posted ones
    count.  A newer version of a line retracts the contribution of the
    version it replaces; exact repeats change nothing.
    """
    posted = latest_version(raw_headers).where(F.col("state") == "posted").select(
        "source_company", F.col("id").alias("move_id")
    )
    shared_checkpoint_dir(spark)
    posted = posted.checkpoint()  # every batch reads it
    store = VersionStore(store_dir, rollup=trial_balance_rollup(posted))
    stream_into_store(spark, landing_dir, "account_move_line", store, checkpoint_dir, files_per_batch)
    return current_totals(spark, store).select(
        "source_company",
        "posting_month",
        "account_key",
        F.col("debit").alias("total_debit"),
        F.col("credit").alias("total_credit"),
        F.col("balance").alias("net_balance"),
        F.col("_rows").alias("transaction_count"),
    )


def daily_sales_rollup() -> Rollup:
    """Confirmed order value per company and order day."""

    def contribution(orders: DataFrame) -> DataFrame:
        return orders.where(F.col("state").isin("sale", "done")).select(
            "source_company", F.col("date_order").cast("date").alias("order_day"), "amount_total"
        )

    return Rollup(contribution, ("source_company", "order_day"), (("amount_total", "decimal(28,2)"),))


def streaming_daily_sales(
    spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Daily confirmed order value per company, kept current as order versions stream in."""
    store = VersionStore(store_dir, rollup=daily_sales_rollup())
    stream_into_store(spark, landing_dir, "sale_order", store, checkpoint_dir, files_per_batch)
    return current_totals(spark, store).select(
        "source_company",
        "order_day",
        F.col("_rows").alias("orders"),
        F.col("amount_total").alias("order_value"),
    )
