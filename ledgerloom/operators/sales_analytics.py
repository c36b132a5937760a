"""Sales and margin analytics: margins, backlog, order-to-cash, rankings, cohorts, sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.periods import month_start
from ledgerloom.operators.joins import join_spreading_hot_keys
from ledgerloom.operators.ranking import rank_within_groups
from ledgerloom.operators.sales import CONFIRMED_STATES
from ledgerloom.operators.versions import latest_version


def _confirmed(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_state").isin(*CONFIRMED_STATES))


def gross_margin_by_product_month(ledger: DataFrame) -> DataFrame:
    """Ledger revenue less direct cost per company, product and month."""
    is_revenue = F.col("financial_statement_section") == "Revenue"
    is_cogs = F.col("account_type") == "expense_direct_cost"
    zero = F.lit(0).cast("decimal(19,2)")
    monthly = (
        ledger.where(F.col("product_id").isNotNull() & (is_revenue | is_cogs))
        .groupBy("source_company", "product_id", "posting_month")
        .agg(
            F.sum(F.when(is_revenue, F.col("credit") - F.col("debit")).otherwise(zero)).cast("decimal(29,2)").alias("revenue"),
            F.sum(F.when(is_cogs, F.col("debit") - F.col("credit")).otherwise(zero)).cast("decimal(29,2)").alias("cogs"),
        )
        .withColumn("margin", (F.col("revenue") - F.col("cogs")).cast("decimal(30,2)"))
    )
    return monthly.withColumn(
        "margin_pct",
        F.when(
            F.col("revenue") != 0,
            (F.col("margin") * 10000).cast("double") / (F.col("revenue") * 100).cast("double"),
        ),
    )


def open_order_backlog(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Confirmed order lines not yet fully delivered or invoiced, with the open value."""
    confirmed = _confirmed(orders).select("source_company", "sale_order_id", "order_number")
    lines = order_lines.where(F.coalesce(F.col("line_state") != "cancel", F.lit(True)))
    zero = F.lit(0).cast("decimal(18,4)")
    open_delivery = (F.col("quantity_ordered") - F.coalesce(F.col("quantity_delivered"), zero)).cast("decimal(19,4)")
    open_invoice = (F.col("quantity_ordered") - F.coalesce(F.col("quantity_invoiced"), zero)).cast("decimal(19,4)")
    joined = join_spreading_hot_keys(lines, confirmed, ["source_company", "sale_order_id"]).select(
        "source_company",
        "order_number",
        "order_line_id",
        "product_id",
        open_delivery.alias("open_delivery"),
        open_invoice.alias("open_invoice"),
        "unit_price",
        "discount_percent",
    )
    gross = (F.col("open_invoice") * F.col("unit_price")).cast("decimal(24,8)")
    keep = (F.lit(100) - F.col("discount_percent")).cast("decimal(10,4)")
    open_value = (gross * keep) / F.lit(100)
    return joined.where((F.col("open_delivery") > 0) | (F.col("open_invoice") > 0)).select(
        "source_company",
        "order_number",
        "order_line_id",
        "product_id",
        "open_delivery",
        "open_invoice",
        open_value.cast("decimal(38,10)").alias("open_value"),
    )


def order_to_cash_status(orders: DataFrame, order_lines: DataFrame, moves: DataFrame) -> DataFrame:
    """Per order: delivered share, invoiced and paid amounts, and the furthest stage reached.

    Lines and invoices are aggregated per order before joining the orders,
    so no order's lines or invoices are paired with anything.
    """
    delivered = order_lines.groupBy("source_company", "sale_order_id").agg(
        F.sum("quantity_delivered").alias("_delivered"), F.sum("quantity_ordered").alias("_ordered")
    )
    sign = F.when(F.col("move_type") == "out_invoice", F.lit(1)).otherwise(F.lit(-1))
    billed = (
        moves.where(F.col("move_type").isin("out_invoice", "out_refund"))
        .groupBy("source_company", F.col("invoice_origin").alias("order_number"))
        .agg(
            F.sum(sign * F.col("amount_total")).alias("_invoiced"),
            F.sum(F.when(F.col("payment_state") == "paid", sign * F.col("amount_total"))).alias("_paid"),
        )
    )
    joined = orders.join(delivered, ["source_company", "sale_order_id"], "left").join(
        billed, ["source_company", "order_number"], "left"
    )
    share = F.when(
        F.col("_ordered").isNotNull() & (F.col("_ordered") != 0),
        F.col("_delivered").cast("double") / F.col("_ordered").cast("double"),
    )
    invoiced = F.coalesce(F.col("_invoiced"), F.lit(0)).cast("decimal(29,2)")
    paid = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(29,2)")
    result = joined.select(
        "source_company",
        "sale_order_id",
        "order_number",
        "amount_total",
        share.alias("delivered_qty_share"),
        invoiced.alias("invoiced"),
        paid.alias("paid"),
        "order_state",
    )
    stage = (
        F.when((F.col("invoiced") > 0) & (F.col("paid") == F.col("invoiced")), "paid")
        .when(F.col("invoiced") > 0, "invoiced")
        .when(F.coalesce(F.col("delivered_qty_share") >= 1, F.lit(False)), "delivered")
        .when(F.col("order_state").isin(*CONFIRMED_STATES), "confirmed")
        .otherwise("open")
    )
    return result.withColumn("stage", stage).drop("order_state")


def sales_by_month(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Confirmed order value per company and month beside posted ledger revenue."""
    booked = _confirmed(orders).groupBy("source_company", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("amount_total").alias("_value")
    )
    revenue = (
        ledger.where(F.col("financial_statement_section") == "Revenue")
        .groupBy("source_company", F.col("posting_month").alias("month"))
        .agg(F.sum(F.col("credit") - F.col("debit")).alias("_revenue"))
    )
    both = booked.join(revenue, ["source_company", "month"], "full")
    return both.select(
        "source_company",
        "month",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(28,2)").alias("order_value"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(29,2)").alias("gl_revenue"),
    )


def _top(df: DataFrame, group: list[str], order: list, n: int) -> DataFrame:
    """Rows ranked 1..n per group; the rank filter lets Spark keep n rows per task before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_customers_by_gl_revenue(ledger: DataFrame, raw_partners: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customers per company and year by ledger revenue, with the partner's name."""
    revenue = (
        ledger.where((F.col("financial_statement_section") == "Revenue") & F.col("partner_id").isNotNull())
        .groupBy("source_company", "posting_year", "partner_id")
        .agg(F.sum(F.col("credit") - F.col("debit")).cast("decimal(29,2)").alias("revenue"))
    )
    top = _top(
        revenue,
        ["source_company", "posting_year"],
        [F.col("revenue").desc(), F.col("partner_id").asc()],
        n,
    )
    names = latest_version(raw_partners.select("source_company", "id", "name", "write_date")).select(
        "source_company", F.col("id").alias("partner_id"), F.col("name").alias("partner_name")
    )
    return top.join(names, ["source_company", "partner_id"], "left").select(
        "source_company", "posting_year", "rank", "partner_id", "partner_name", "revenue"
    )


def top_products_by_revenue(orders: DataFrame, order_lines: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products per company and order year by confirmed, non-cancelled line value."""
    confirmed = _confirmed(orders).select(
        "source_company", "sale_order_id", F.year("order_date").alias("order_year")
    )
    lines = order_lines.where(
        F.coalesce(F.col("line_state") != "cancel", F.lit(True)) & F.col("product_id").isNotNull()
    )
    totals = (
        join_spreading_hot_keys(lines, confirmed, ["source_company", "sale_order_id"])
        .groupBy("source_company", "order_year", "product_id")
        .agg(F.sum("subtotal").alias("value"), F.sum("quantity_ordered").alias("quantity"))
    )
    top = _top(totals, ["source_company", "order_year"], [F.col("value").desc(), F.col("product_id").asc()], n)
    return top.select("source_company", "order_year", "rank", "product_id", "value", "quantity")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort who order again 0, 1, 2... months later.

    Orders are first reduced to distinct (customer, month) pairs, so even a
    customer with a large share of all orders contributes a few dozen rows.
    """
    active = (
        _confirmed(orders)
        .select("source_company", "customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    first = active.groupBy("source_company", "customer_id").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(first, ["source_company", "customer_id"]).withColumn(
        "months_since",
        ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int"),
    )
    counts = tagged.groupBy("source_company", "cohort_month", "months_since").agg(
        F.countDistinct("customer_id").alias("customers")
    )
    sizes = first.groupBy("source_company", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, ["source_company", "cohort_month"]).select(
        "source_company", "cohort_month", "months_since", "customers", "cohort_size"
    )


def customer_rfm_scores(orders: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 scores within each company.

    Scores use exact ranks (``5 - floor(5 * (rank - 1) / n)``), computed by
    :func:`rank_within_groups` so a large company is ranked across many tasks.
    """
    cutoff = F.lit(as_of.isoformat()).cast("timestamp_ntz")  # midnight, read without a time zone
    per_customer = (
        _confirmed(orders)
        .where(F.col("order_date") < cutoff)
        .groupBy("source_company", "customer_id")
        .agg(
            F.max("order_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("amount_total").alias("monetary"),
        )
        .select(
            "source_company",
            "customer_id",
            F.datediff(F.lit(as_of), F.col("_last").cast("date")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )

    def score(rank: str, size: str):
        return (F.lit(5) - F.floor(F.lit(5) * (F.col(rank) - 1) / F.col(size))).cast("int")

    ranked = rank_within_groups(
        per_customer,
        ["source_company"],
        [F.col("recency_days").asc(), F.col("customer_id").asc()],
        "_r_rank",
        "_n",
    )
    ranked = rank_within_groups(
        ranked, ["source_company"], [F.col("frequency").desc(), F.col("customer_id").asc()], "_f_rank"
    )
    ranked = rank_within_groups(
        ranked, ["source_company"], [F.col("monetary").desc(), F.col("customer_id").asc()], "_m_rank"
    )
    return ranked.select(
        "source_company",
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_rank", "_n").alias("r_score"),
        score("_f_rank", "_n").alias("f_score"),
        score("_m_rank", "_n").alias("m_score"),
    )


def approx_distinct_customers_monthly(ledger: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct invoiced customers per company and month.

    A HyperLogLog++ sketch (relative error ``rsd``) answers large groups;
    groups whose estimate is below ``exact_below`` are recounted exactly, so
    small counts are exact.  The recount reads only the small groups.
    """
    invoiced = ledger.where((F.col("move_type") == "out_invoice") & F.col("partner_id").isNotNull()).select(
        "source_company", "posting_month", "partner_id"
    )
    estimate = invoiced.groupBy("source_company", "posting_month").agg(
        F.approx_count_distinct("partner_id", rsd).alias("_estimate")
    )
    small = estimate.where(F.col("_estimate") < exact_below).select("source_company", "posting_month")
    exact = (
        invoiced.join(small, ["source_company", "posting_month"], "left_semi")
        .groupBy("source_company", "posting_month")
        .agg(F.countDistinct("partner_id").alias("_exact"))
    )
    return estimate.join(exact, ["source_company", "posting_month"], "left").select(
        "source_company",
        "posting_month",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias("customers"),
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of confirmed order totals per company and year.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1 / accuracy``), merged across tasks.
    """
    values = _confirmed(orders).select(
        "source_company", F.year("order_date").alias("order_year"), F.col("amount_total").cast("double").alias("v")
    )
    q = values.groupBy("source_company", "order_year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("v", [0.25, 0.5, 0.75, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "source_company",
        "order_year",
        "orders",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        F.col("_q")[3].alias("p99"),
    )


def products_bought_together(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Pairs of products that share confirmed orders, with how much oftener than by chance (``lift``).

    Pairs are formed within an order, so the work follows the sizes of orders
    and not how common a product is, and they are counted before they are shuffled.
    """
    order = ["source_company", "sale_order_id"]
    confirmed = orders.where(F.col("order_state").isin("sale", "done")).select(*order)
    kept = order_lines.where(F.col("product_id").isNotNull() & (F.coalesce("line_state", F.lit("")) != "cancel"))
    baskets = kept.join(confirmed, order, "left_semi").groupBy(*order).agg(F.sort_array(F.collect_set("product_id")).alias("products"))

    sold = baskets.select("source_company", F.explode("products").alias("product")).groupBy("source_company", "product").count()
    totals = baskets.groupBy("source_company").agg(F.count(F.lit(1)).alias("orders"))
    after = F.expr("slice(products, place + 2, size(products))")
    pairs = (
        baskets.select("source_company", "products", F.posexplode("products").alias("place", "product_a"))
        .select("source_company", "product_a", F.explode(after).alias("product_b"))
        .groupBy("source_company", "product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        times = sold.select("source_company", F.col("product").alias(f"product_{side}"), F.col("count").alias(f"orders_{side}"))
        pairs = pairs.join(times, ["source_company", f"product_{side}"])
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(totals, "source_company").select(
        "source_company",
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together").cast("double") * F.col("orders") / by_chance).alias("lift"),
    )
