"""Stock issues costed first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import broadcast_if_small, join_spreading_hot_keys
from ledgerloom.operators.ranking import running_total_within_groups

#: Moves of one product that are matched together, on average.
BLOCK_MOVES = 50_000

#: Stock locations up to this number are broadcast to the moves.
MAX_BROADCAST_LOCATIONS = 200_000


def _stock_queues(movements: DataFrame, locations: DataFrame) -> DataFrame:
    """Receipts into and issues out of stock, each with its place in the product's queue of units.

    ``upto`` is the number of units received (or issued) up to and including
    the move.
    """
    internal = locations.where(F.col("usage") == "internal").select("source_company", "id").distinct()
    internal = broadcast_if_small(internal, MAX_BROADCAST_LOCATIONS)
    moves = movements.where(F.col("quantity_actual") > 0)
    for side in ("source", "destination"):
        known = internal.withColumnRenamed("id", f"{side}_location_id").withColumn(f"{side}_in_stock", F.lit(True))
        moves = moves.join(known, ["source_company", f"{side}_location_id"], "left")
    leaves, enters = (F.coalesce(f"{side}_in_stock", F.lit(False)) for side in ("source", "destination"))
    queued = moves.where(leaves != enters).select(
        F.struct("source_company", "product_id", leaves.alias("is_issue")).alias("queue"),
        "scheduled_date",
        "stock_move_id",
        F.col("quantity_actual").alias("quantity"),
        F.coalesce("price_unit", F.lit(0).cast("decimal(18,4)")).alias("price"),
    )
    return running_total_within_groups(queued, "queue", ["scheduled_date", "stock_move_id"], "quantity", "upto")


def fifo_stock_costing(movements: DataFrame, locations: DataFrame) -> DataFrame:
    """Cost of every stock issue from the unit prices of the goods received first.

    The n-th unit issued costs what the n-th unit received did.  Receipts and
    issues of a product lie side by side on one axis of units, which is cut into
    blocks so that a product with very many moves is spread over tasks.  Inside a
    block the ends of all moves cut the axis into segments; each belongs to one
    issue and at most one receipt, found by walking from the far end.
    """
    queues = _stock_queues(movements, locations).withColumn("product", F.struct("queue.source_company", "queue.product_id"))
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_MOVES)
    widths = queues.groupBy("product").agg(F.ceil(F.max("upto") / blocks).cast("decimal(28,0)").alias("width"))
    placed = (
        join_spreading_hot_keys(queues, widths, ["product"])
        .withColumn("first_block", F.expr("(upto - quantity) div width"))
        .withColumn("block", F.explode(F.expr("sequence(first_block, (upto - 0.0001) div width)")))
    )
    block_end = ((F.col("block") + 1).cast("decimal(19,0)") * F.col("width")).cast("decimal(32,4)")
    pieces = placed.withColumn("end", F.least(F.col("upto").cast("decimal(32,4)"), block_end)).withColumn(
        "block_start", (F.col("block").cast("decimal(19,0)") * F.col("width")).cast("decimal(32,4)")
    )

    backwards = Window.partitionBy("product", "block").orderBy(F.col("end").desc(), "queue.is_issue")
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_issue = F.col("queue.is_issue")
    segments = pieces.select(
        "product",
        F.last(F.when(is_issue, F.struct("stock_move_id", "quantity")), ignorenulls=True).over(so_far).alias("issue"),
        F.last(F.when(~is_issue, F.col("price")), ignorenulls=True).over(so_far).alias("price"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), "block_start")).cast("decimal(18,4)").alias("units"),
    )
    covered = F.when(F.col("price").isNotNull(), F.col("units")).otherwise(F.lit(0))
    cost = (F.col("units") * F.coalesce("price", F.lit(0).cast("decimal(18,4)"))).cast("decimal(37,8)")
    return (
        segments.where(F.col("issue").isNotNull())
        .groupBy("product", "issue")
        .agg(F.sum(covered).cast("decimal(28,4)").alias("covered_quantity"), F.sum(cost).cast("decimal(38,8)").alias("fifo_cost"))
        .select(
            "product.source_company", "issue.stock_move_id", "product.product_id", "issue.quantity", "covered_quantity", "fifo_cost"
        )
    )
