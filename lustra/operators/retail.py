"""Retail measures, star joins and business questions over the current feed rows.

Revenue is always line revenue (price x quantity x (1 - discount)), never the order-level
``total_amount``. Joins keep the fact table first; the catalog and store tables are small
dimensions that Spark broadcasts when their measured size is under the broadcast threshold and
joins by shuffle otherwise. Aggregates that feed a dimension join are taken per order or per
customer first, so that the join sees one row per key instead of one per line, and map-side
partial aggregation collapses hot keys (a bestseller, the walk-in guest account) before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lustra.functions.money import exact_mean, line_revenue, total
from lustra.functions.text import strip
from lustra.operators.current import (
    current_lines,
    current_purchases_clean,
    current_shoppers,
    current_stock,
)

ONLINE = "online"
IN_STORE = "in-store"


# ---------------------------------------------------------------------------------------------
# Measures and filters
# ---------------------------------------------------------------------------------------------

def with_revenue(lines: DataFrame, name: str = "revenue") -> DataFrame:
    """Adds the exact decimal line revenue."""
    return lines.withColumn(name, line_revenue())


def line_revenue_table(lines: DataFrame) -> DataFrame:
    """One row per order line: its id, its order and its revenue as DOUBLE."""
    return current_lines(lines).select(
        "order_item_id", "order_id", line_revenue().cast("double").alias("revenue")
    )


def online_orders(purchases: DataFrame) -> DataFrame:
    """Current orders placed online, with the cleaned channel."""
    return current_purchases_clean(purchases).filter(F.col("channel") == ONLINE)


def in_store_orders(purchases: DataFrame) -> DataFrame:
    """Current orders placed in a store, with the cleaned channel."""
    return current_purchases_clean(purchases).filter(F.col("channel") == IN_STORE)


def sold_lines(lines: DataFrame, purchases: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Current lines of current orders, with order attributes (and ``more`` of them) and the exact
    revenue ``rev``."""
    orders = current_purchases_clean(purchases).select(
        "order_id", "customer_id", "store_id", "order_date", "payment_method", "channel", *more
    )
    return with_revenue(current_lines(lines), "rev").join(orders, "order_id")


def order_revenue(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per current order that has lines: its attributes, revenue, units and line count."""
    per_order = (
        with_revenue(current_lines(lines), "rev")
        .groupBy("order_id")
        .agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    orders = current_purchases_clean(purchases).select("order_id", "customer_id", "store_id", "order_date", "channel")
    return per_order.join(orders, "order_id")


def sales_enriched(lines, purchases, products, shoppers, stores, order_columns: tuple[str, ...] = (),
                   store_columns: tuple[str, ...] = ()) -> DataFrame:
    """The wide sales view: each sold line with order, product, shopper and store attributes, and with
    further columns of orders and stores if asked."""
    prods = products.select(
        "product_id", "product_name", "category", "is_organic", strip("brand").alias("brand")
    )
    shop = current_shoppers(shoppers).select(
        "customer_id", "loyalty_tier", F.col("state").alias("customer_state")
    )
    sto = stores.select(
        "store_id", "store_name", "store_type", F.col("state").alias("store_state"), *store_columns
    )
    sold = sold_lines(lines, purchases, order_columns).join(prods, "product_id")
    return (
        sold.join(shop, "customer_id", "left")
        .join(sto, "store_id", "left")
        .select(
            "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct",
            F.col("rev").cast("double").alias("revenue"),
            "customer_id", "store_id", "order_date", "payment_method", "channel",
            "product_name", "category", "is_organic", "brand",
            "loyalty_tier", "customer_state", "store_name", "store_type", "store_state",
            *order_columns, *store_columns,
        )
    )


def inventory_enriched(stock, stores, products, store_columns: tuple[str, ...] = ()) -> DataFrame:
    """The wide stock view: each current stock row with store and product attributes, and with further
    columns of stores if asked."""
    sto = stores.select("store_id", "store_name", "store_type", F.col("state").alias("store_state"), *store_columns)
    prods = products.select("product_id", "product_name", "category")
    return (
        current_stock(stock)
        .join(sto, "store_id")
        .join(prods, "product_id")
        .select(
            "store_id", "product_id", "store_name", "store_type", "store_state", "product_name",
            "category", "quantity_on_hand", "reorder_point", "needs_reorder", "last_restocked_date", *store_columns,
        )
    )


# ---------------------------------------------------------------------------------------------
# Business questions
# ---------------------------------------------------------------------------------------------

def revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue per product category, highest first."""
    return (
        with_revenue(current_lines(lines), "rev")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(total("rev").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), "category")
    )


def top_customers(lines, purchases, shoppers, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime line revenue."""
    spend = (
        order_revenue(lines, purchases)
        .groupBy("customer_id")
        .agg(F.sum("rev").alias("rev"))
    )
    shop = current_shoppers(shoppers).select("customer_id", "first_name", "last_name", "loyalty_tier")
    return (
        spend.join(shop, "customer_id")
        .select("customer_id", "first_name", "last_name", "loyalty_tier",
                F.col("rev").cast("double").alias("lifetime_spend"))
        .orderBy(F.desc_nulls_last("lifetime_spend"), "customer_id")
        .limit(n)
    )


def monthly_revenue(lines, purchases, start=None, end=None) -> DataFrame:
    """Line revenue per calendar month of the order date; optionally within [start, end)."""
    orders = order_revenue_window(lines, purchases, start, end)
    return (
        orders.groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(total("rev").alias("monthly_revenue"))
        .orderBy("order_month")
    )


def order_revenue_window(lines, purchases, start=None, end=None) -> DataFrame:
    """Per-order revenue of orders dated in [start, end), with the date filter on the headers."""
    per_order = with_revenue(current_lines(lines), "rev").groupBy("order_id").agg(F.sum("rev").alias("rev"))
    orders = current_purchases_clean(purchases).select("order_id", "order_date")
    if start is not None:
        orders = orders.filter(F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        orders = orders.filter(F.col("order_date") < F.lit(end).cast("date"))
    return per_order.join(orders, "order_id")


def monthly_revenue_for_year(lines, purchases, year: int = 2024) -> DataFrame:
    """Monthly line revenue within one calendar year."""
    return monthly_revenue(lines, purchases, f"{year:04d}-01-01", f"{year + 1:04d}-01-01")


def reorder_list(stock, stores, products) -> DataFrame:
    """Products needing reorder at each store, with format, category, stock and reorder point."""
    flagged = current_stock(stock).filter(F.col("needs_reorder"))
    return (
        flagged.join(stores.select("store_id", "store_name", "store_type"), "store_id")
        .join(products.select("product_id", "product_name", "category"), "product_id")
        .select("store_id", "store_name", "store_type", "product_id", "product_name", "category",
                "quantity_on_hand", "reorder_point")
        .orderBy("store_name", "category", "store_id", "product_id")
    )


def revenue_by_channel(lines, purchases) -> DataFrame:
    """Orders with lines and line revenue per cleaned channel."""
    return (
        order_revenue(lines, purchases)
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("total_orders"), total("rev").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), "channel")
    )


def _orders_with_shopper(lines, purchases, shoppers) -> DataFrame:
    shop = current_shoppers(shoppers).select("customer_id", "loyalty_tier", F.col("state").alias("customer_state"))
    return order_revenue(lines, purchases).join(shop, "customer_id")


def aov_by_tier(lines, purchases, shoppers) -> DataFrame:
    """Average order value (line revenue over distinct orders) per loyalty tier."""
    return (
        _orders_with_shopper(lines, purchases, shoppers)
        .groupBy("loyalty_tier")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("rev").alias("rev"))
        .select("loyalty_tier", "order_count",
                F.try_divide(F.col("rev").cast("double"), F.col("order_count").cast("double")).alias("avg_order_value"))
        .orderBy(F.desc_nulls_last("avg_order_value"), "loyalty_tier")
    )


def top_brands(lines, products, n: int = 10) -> DataFrame:
    """The ``n`` brands (stripped of padding) with the highest line revenue, with units sold."""
    per_product = (
        with_revenue(current_lines(lines), "rev")
        .groupBy("product_id")
        .agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("units"))
    )
    return (
        per_product.join(products.select("product_id", strip("brand").alias("brand")), "product_id")
        .groupBy("brand")
        .agg(F.sum("units").cast("bigint").alias("units_sold"), total("rev").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), "brand")
        .limit(n)
    )


def top_products(lines, products, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest line revenue, told apart by id."""
    per_product = (
        with_revenue(current_lines(lines), "rev").groupBy("product_id").agg(F.sum("rev").alias("rev"))
    )
    return (
        per_product.join(products.select("product_id", "product_name", strip("brand").alias("brand")), "product_id")
        .select("product_id", "product_name", "brand", F.col("rev").cast("double").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), "product_id")
        .limit(n)
    )


def store_order_value(lines, purchases, stores) -> DataFrame:
    """Per known store: in-store orders with lines and their average line revenue."""
    per_store = (
        order_revenue(lines, purchases)
        .filter(F.col("channel") == IN_STORE)
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("rev").alias("rev"))
    )
    return per_store.join(stores.select("store_id", "store_name"), "store_id").select(
        "store_id", "store_name", "order_count",
        F.try_divide(F.col("rev").cast("double"), F.col("order_count").cast("double")).alias("avg_order_value"),
    )


def top_store_by_aov(lines, purchases, stores, n: int = 1) -> DataFrame:
    """The ``n`` stores with the highest average in-store order value."""
    return store_order_value(lines, purchases, stores).orderBy(
        F.desc_nulls_last("avg_order_value"), "store_id"
    ).limit(n)


def spend_by_tier(lines, purchases, shoppers) -> DataFrame:
    """Buyers, orders, revenue and revenue per buyer per loyalty tier."""
    per_customer = (
        order_revenue(lines, purchases)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev"))
    )
    shop = current_shoppers(shoppers).select("customer_id", "loyalty_tier")
    return (
        per_customer.join(shop, "customer_id")
        .groupBy("loyalty_tier")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").cast("bigint").alias("orders"),
             total("rev").alias("revenue"))
        .withColumn("revenue_per_buyer", F.try_divide(F.col("revenue"), F.col("buyers").cast("double")))
        .orderBy(F.desc_nulls_last("revenue"), "loyalty_tier")
    )


def organic_share(lines, products) -> DataFrame:
    """Organic line revenue, all line revenue and the organic percentage, in one row."""
    joined = with_revenue(current_lines(lines), "rev").join(products.select("product_id", "is_organic"), "product_id")
    agg = joined.agg(
        total(F.when(F.col("is_organic"), F.col("rev"))).alias("organic_revenue"),
        total("rev").alias("total_revenue"),
    )
    pct = F.when(F.col("total_revenue") != 0, F.lit(100.0) * F.col("organic_revenue") / F.col("total_revenue"))
    return agg.withColumn("organic_pct", pct)


def category_by_channel(lines, purchases, products) -> DataFrame:
    """Units and revenue per channel and category, ranked by units within the channel."""
    per = (
        sold_lines(lines, purchases)
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("channel", "category")
        .agg(F.sum("quantity").cast("bigint").alias("units"), total("rev").alias("revenue"))
    )
    rank = F.rank().over(Window.partitionBy("channel").orderBy(F.desc_nulls_last("units")))
    return per.withColumn("units_rank", rank.cast("int")).orderBy("channel", "units_rank", "category")


def stores_by_reorders(stock, stores, n: int = 10) -> DataFrame:
    """The ``n`` stores with the most current stock rows needing reorder."""
    counts = (
        current_stock(stock).filter(F.col("needs_reorder"))
        .groupBy("store_id").agg(F.count(F.lit(1)).alias("reorder_count"))
    )
    return (
        counts.join(stores.select("store_id", "store_name"), "store_id")
        .select("store_id", "store_name", "reorder_count")
        .orderBy(F.desc("reorder_count"), "store_id")
        .limit(n)
    )


def top_rated_brands(products, n: int = 10) -> DataFrame:
    """The ``n`` brands with the highest unweighted mean product rating."""
    return (
        products.filter(F.col("rating").isNotNull())
        .groupBy(strip("brand").alias("brand"))
        .agg(exact_mean("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rated_products"))
        .orderBy(F.desc("avg_rating"), F.desc("rated_products"), "brand")
        .limit(n)
    )


def basket_size(lines, purchases, shoppers) -> DataFrame:
    """Mean units and lines per order, by cleaned channel and loyalty tier."""
    return (
        _orders_with_shopper(lines, purchases, shoppers)
        .groupBy("channel", "loyalty_tier")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("units").alias("units"),
            F.sum("lines").alias("lines"),
        )
        .select(
            "channel", "loyalty_tier", "orders",
            (F.col("units").cast("double") / F.col("orders").cast("double")).alias("avg_units"),
            (F.col("lines").cast("double") / F.col("orders").cast("double")).alias("avg_lines"),
        )
        .orderBy("channel", "loyalty_tier")
    )


def revenue_by_state(lines, purchases, shoppers=None, stores=None, basis: str = "customer") -> DataFrame:
    """Line revenue per state: of the buying customer, or (basis ``store``) of the selling store."""
    if basis == "customer":
        return (
            _orders_with_shopper(lines, purchases, shoppers)
            .groupBy(F.col("customer_state").alias("state"))
            .agg(total("rev").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), "state")
        )
    if basis == "store":
        in_store = order_revenue(lines, purchases).filter(F.col("channel") == IN_STORE)
        return (
            in_store.join(stores.select("store_id", "state"), "store_id")
            .groupBy("state")
            .agg(total("rev").alias("revenue"), F.count_distinct("store_id").alias("stores"))
            .orderBy(F.desc_nulls_last("revenue"), "state")
        )
    raise ValueError(f"unknown basis {basis!r}; use 'customer' or 'store'")


def order_count(purchases: DataFrame) -> DataFrame:
    """The number of distinct orders, whatever their versions and repeats."""
    return purchases.select("order_id").distinct().agg(F.count(F.lit(1)).alias("order_count"))


def revenue_reconciliation(lines, purchases, products) -> DataFrame:
    """Line revenue over every line and through the category, month and channel views,
    against the order-level totals that are not revenue."""
    orders = current_purchases_clean(purchases)
    marked = (
        with_revenue(current_lines(lines), "rev").select("order_id", "product_id", "rev")
        .join(products.select("product_id").distinct().withColumn("_known", F.lit(True)), "product_id", "left")
        .join(orders.select("order_id", "order_date", "channel"), "order_id", "left")
    )
    # Every view is a condition on the same joined lines, so they are read and joined once.
    views = {
        "all_lines": F.lit(True), "by_category": F.col("_known"),
        "by_month": F.col("order_date").isNotNull(), "by_channel": F.col("channel").isNotNull(),
    }
    sums = marked.agg(*[
        F.struct(F.lit(name).alias("view"), total(F.when(cond, F.col("rev"))).alias("revenue"), F.count_if(cond).alias("line_count")).alias(name)
        for name, cond in views.items()
    ])
    totals = orders.agg(total(F.col("total_amount").cast("decimal(18,2)")).alias("revenue")).select(
        F.lit("order_totals").alias("view"), "revenue", F.lit(None).cast("bigint").alias("line_count")
    )
    return sums.select(F.inline(F.array(*views))).unionByName(totals)


def stock_cover(stock, purchases, lines, first_day: str, last_day: str) -> DataFrame:
    """Days that each store's stock of a product lasts at its in-store sales rate between two days.

    One row per current stock row; ``days_of_cover`` is NULL where nothing was sold, and negative
    stock covers no day.
    """
    days = F.datediff(F.lit(last_day).cast("date"), F.lit(first_day).cast("date")) + 1
    orders = current_purchases_clean(purchases).filter(
        (F.col("channel") == "in-store") & F.col("order_date").cast("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    ).select("order_id", "store_id")
    sold = (
        current_lines(lines).select("order_id", "product_id", "quantity").join(orders, "order_id")
        .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units_sold"))
    )
    shelf = current_stock(stock).select("store_id", "product_id", "quantity_on_hand")
    units = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    return shelf.join(sold, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "quantity_on_hand", units.alias("units_sold"),
        F.when(units != 0, days * F.greatest("quantity_on_hand", F.lit(0)) / units).cast("double").alias("days_of_cover"),
    )


def stock_value_by_store(stock, stores, products) -> DataFrame:
    """On-hand stock valued at list price per store and category (exact decimal sums), with the
    number of rows whose recorded quantity is negative, which reduce the value as booked."""
    valued = (
        current_stock(stock)
        .join(stores.select("store_id", "store_name"), "store_id")
        .join(products.select("product_id", "category", "unit_price"), "product_id")
    )
    return (
        valued.groupBy("store_id", "store_name", "category")
        .agg(
            F.sum("quantity_on_hand").cast("bigint").alias("units_on_hand"),
            total(F.col("unit_price").cast("decimal(18,2)") * F.col("quantity_on_hand")).alias("stock_value"),
            F.count_if(F.col("quantity_on_hand") < 0).alias("negative_rows"),
        )
        .orderBy("store_id", "category")
    )


LATE_AFTER_DAYS = 4


def late_lines_by_store(lines, purchases, stores, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per selling store: current in-store lines, how many landed at or after the start of
    ``order_date + late_after_days``, and that share; finds stores whose feeds lag."""
    orders = current_purchases_clean(purchases).filter(F.col("channel") == IN_STORE).select("order_id", "store_id", "order_date")
    cutoff = F.date_add("order_date", late_after_days).cast("timestamp_ntz")
    per_store = (
        current_lines(lines).select("order_id", "loaded_at")
        .join(orders, "order_id")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("loaded_at") >= cutoff).alias("late_lines"))
    )
    return (
        per_store.join(stores.select("store_id", "store_name"), "store_id")
        .select("store_id", "store_name", "lines", "late_lines",
                (F.col("late_lines").cast("double") / F.col("lines").cast("double")).alias("late_share"))
        .orderBy(F.desc("late_share"), "store_id")
    )
