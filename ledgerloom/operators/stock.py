"""Stock reports: on-hand quantities, valuation, punctuality and unvalued moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.periods import month_start


def stock_on_hand(stock_moves: DataFrame, external_locations: tuple[int, ...] = (8, 9)) -> DataFrame:
    """Net quantity per company, product and internal location from completed moves.

    Each move is split into a receipt at its destination and an issue at its
    source (NULL locations skipped); vendor and customer locations are not
    stock.  Partial aggregation nets the quantities before the shuffle.
    """
    done = stock_moves.where((F.col("move_state") == "done") & F.col("quantity_done").isNotNull())
    legs = done.select(
        "source_company",
        "product_id",
        "scheduled_date",
        F.explode(
            F.array(
                F.struct(F.col("destination_location_id").alias("location_id"), F.col("quantity_done").alias("qty")),
                F.struct(F.col("source_location_id").alias("location_id"), (-F.col("quantity_done")).alias("qty")),
            )
        ).alias("_leg"),
    ).select("source_company", "product_id", "scheduled_date", "_leg.location_id", "_leg.qty")
    internal = legs.where(F.col("location_id").isNotNull() & ~F.col("location_id").isin(*external_locations))
    return (
        internal.groupBy("source_company", "product_id", "location_id")
        .agg(F.sum("qty").cast("decimal(28,4)").alias("quantity"), F.max("scheduled_date").alias("last_move"))
        .where(F.col("quantity") != 0)
    )


def inventory_valuation_monthly(movements: DataFrame, stock_location_id: int = 12) -> DataFrame:
    """Value received into and issued from main stock per company, product and month, with running value."""
    valued = movements.where(F.col("movement_value").isNotNull())
    into = (F.col("destination_location_id") == stock_location_id) & ~F.coalesce(
        F.col("source_location_id") == stock_location_id, F.lit(False)
    )
    out_of = (F.col("source_location_id") == stock_location_id) & ~F.coalesce(
        F.col("destination_location_id") == stock_location_id, F.lit(False)
    )
    zero = F.lit(0).cast("decimal(37,8)")
    monthly = (
        valued.where(into | out_of)
        .groupBy("source_company", "product_id", "movement_month")
        .agg(
            F.sum(F.when(into, F.col("movement_value")).otherwise(zero)).cast("decimal(38,8)").alias("value_in"),
            F.sum(F.when(out_of, F.col("movement_value")).otherwise(zero)).cast("decimal(38,8)").alias("value_out"),
        )
        .withColumn(
            "net_value",
            # With 37 digits on both sides the difference keeps all eight decimals.
            (F.col("value_in").cast("decimal(37,8)") - F.col("value_out").cast("decimal(37,8)")).cast("decimal(38,8)"),
        )
    )
    running = (
        Window.partitionBy("source_company", "product_id")
        .orderBy(F.col("movement_month").asc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("cumulative_value", F.sum("net_value").over(running).cast("decimal(38,8)"))


def delivery_punctuality(
    stock_moves: DataFrame, stock_location_id: int = 12, customer_location_id: int = 9
) -> DataFrame:
    """Share of completed customer deliveries done after their deadline, per company and month."""
    deliveries = stock_moves.where(
        (F.col("move_state") == "done")
        & (F.col("source_location_id") == stock_location_id)
        & (F.col("destination_location_id") == customer_location_id)
        & F.col("date_deadline").isNotNull()
    )
    return (
        deliveries.groupBy("source_company", month_start("scheduled_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("scheduled_date") > F.col("date_deadline")).alias("late"),
        )
        .withColumn("late_pct", (F.col("late") * 100).cast("double") / F.col("deliveries").cast("double"))
    )


def stock_moves_without_valuation(movements: DataFrame, ledger: DataFrame, stock_location_id: int = 12) -> DataFrame:
    """Completed valued moves in or out of main stock with no valuation line in the ledger."""
    at_stock_src = F.coalesce(F.col("source_location_id") == stock_location_id, F.lit(False))
    at_stock_dst = F.coalesce(F.col("destination_location_id") == stock_location_id, F.lit(False))
    candidates = movements.where(
        F.col("movement_value").isNotNull() & (F.col("movement_value") != 0) & (at_stock_src != at_stock_dst)
    )
    valued = ledger.where(F.col("stock_move_id").isNotNull()).select("source_company", "stock_move_id").distinct()
    return candidates.join(valued, ["source_company", "stock_move_id"], "left_anti").select(
        "source_company", "stock_move_id", "product_id", "movement_type", "movement_value", "scheduled_date"
    )


def stock_shortage_forecast(stock_moves: DataFrame, locations: DataFrame) -> DataFrame:
    """Products whose planned moves take more than is on hand, with the first day on which they run short.

    Only moves into or out of a company's internal locations change its stock.
    Overdue moves count on the day they were planned for.
    """
    internal = locations.where(F.col("usage") == "internal").select("source_company", F.col("id").alias("location")).distinct()
    side = lambda column, name: internal.select("source_company", F.col("location").alias(column), F.lit(1).alias(name))
    direction = F.coalesce("arrives", F.lit(0)) - F.coalesce("leaves", F.lit(0))
    moves = (
        stock_moves.where(F.col("move_state").isin("done", "waiting", "confirmed", "assigned"))
        .join(side("destination_location_id", "arrives"), ["source_company", "destination_location_id"], "left")
        .join(side("source_location_id", "leaves"), ["source_company", "source_location_id"], "left")
        .withColumn("direction", direction)
        .where("direction != 0")
    )
    done = F.col("move_state") == "done"
    moved = F.coalesce(F.when(done, F.col("quantity_done")).otherwise(F.col("quantity")), F.lit(0)).cast("decimal(18,4)")
    total = lambda where: F.sum(F.when(where, moved).otherwise(0)).cast("decimal(28,4)")
    # What is done has no day, and comes before all planned days.
    daily = moves.groupBy("source_company", "product_id", F.when(~done, F.to_date("scheduled_date")).alias("day")).agg(
        total(F.col("direction") > 0).alias("arriving"), total(F.col("direction") < 0).alias("leaving")
    )
    so_far = Window.partitionBy("source_company", "product_id").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    net, planned = F.col("arriving") - F.col("leaving"), F.col("day").isNotNull()
    projected = daily.withColumn("stock", F.sum(net).over(so_far))
    quantity = lambda value: F.coalesce(value, F.lit(0)).cast("decimal(38,4)")
    return (
        projected.groupBy("source_company", "product_id")
        .agg(
            quantity(F.sum(F.when(~planned, net))).alias("on_hand"),
            F.min(F.when(F.col("stock") < 0, F.col("day"))).alias("shortage_date"),
            quantity(F.min(F.when(planned, F.col("stock")))).alias("lowest_quantity"),
            quantity(F.sum(F.when(planned, F.col("arriving")))).alias("planned_in"),
            quantity(F.sum(F.when(planned, F.col("leaving")))).alias("planned_out"),
        )
        .where(F.col("shortage_date").isNotNull())
    )
