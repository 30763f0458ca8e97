"""Distribution profiles of the retail tables: the checks a data team reads after each load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.functions.money import exact_mean, round_half_away, total
from lustra.operators.current import (
    current_lines, current_purchases_clean, current_shoppers, current_stock,
)


def profile_customers(shoppers: DataFrame) -> DataFrame:
    """Customers per loyalty tier and preferred channel."""
    return (
        current_shoppers(shoppers)
        .groupBy("loyalty_tier", "preferred_channel")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy("loyalty_tier", "preferred_channel")
    )


def profile_products(products: DataFrame) -> DataFrame:
    """Per category: product count, mean list price (2 places) and mean rating (1 place)."""
    return (
        products.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            round_half_away(exact_mean("unit_price"), 2).alias("avg_price"),
            round_half_away(exact_mean("rating"), 1).alias("avg_rating"),
        )
        .orderBy("category")
    )


def profile_stores(stores: DataFrame) -> DataFrame:
    """Per format and state: store count and mean floor area (whole number)."""
    return (
        stores.groupBy("store_type", "state")
        .agg(
            F.count(F.lit(1)).alias("store_count"),
            round_half_away(exact_mean("square_footage", "bigint"), 0).alias("avg_sqft"),
        )
        .orderBy("store_type", F.desc("store_count"), "state")
    )


def profile_orders(purchases: DataFrame) -> DataFrame:
    """Per cleaned channel and payment method: orders, mean total and total discounts."""
    return (
        current_purchases_clean(purchases)
        .groupBy("channel", "payment_method")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            round_half_away(exact_mean("total_amount"), 2).alias("avg_total"),
            round_half_away(total(F.col("discount_amount").cast("decimal(18,2)")), 2).alias("total_discounts"),
        )
        .orderBy("channel", "payment_method")
    )


def profile_order_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: lines sold, mean unit price and mean discount percentage."""
    return (
        current_lines(lines)
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("items_sold"),
            round_half_away(exact_mean("unit_price"), 2).alias("avg_unit_price"),
            round_half_away(F.lit(100.0) * exact_mean("discount_pct"), 1).alias("avg_discount_pct"),
        )
        .orderBy(F.desc("items_sold"), "category")
    )


def profile_inventory(stock: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store format: stocked rows, mean quantity on hand and rows needing reorder."""
    return (
        current_stock(stock)
        .join(stores.select("store_id", "store_type"), "store_id")
        .groupBy("store_type")
        .agg(
            F.count(F.lit(1)).alias("sku_count"),
            round_half_away(exact_mean("quantity_on_hand", "bigint"), 0).alias("avg_qty"),
            F.count_if(F.coalesce(F.col("needs_reorder"), F.lit(False))).alias("needs_reorder_count"),
        )
        .orderBy("store_type")
    )


def profile_totals(lines: DataFrame, purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Order lines per order (1 place) and current stock rows needing reorder, in one row.

    The three counts are computed as one tagged union and folded by a single aggregate, so the
    job needs no join between one-row results.
    """
    counts = (
        lines.select("order_item_id").distinct().agg(F.count(F.lit(1)).alias("n")).select(F.lit("lines").alias("m"), "n")
        .unionByName(purchases.select("order_id").distinct().agg(F.count(F.lit(1)).alias("n")).select(F.lit("orders").alias("m"), "n"))
        .unionByName(current_stock(stock).filter(F.col("needs_reorder")).agg(F.count(F.lit(1)).alias("n")).select(F.lit("reorder").alias("m"), "n"))
    )
    def pick(m):
        return F.max(F.when(F.col("m") == m, F.col("n")))

    folded = counts.agg(pick("lines").alias("lines"), pick("orders").alias("orders"), pick("reorder").alias("reorder_rows"))
    ratio = F.when(F.col("orders") > 0, F.col("lines").cast("double") / F.col("orders").cast("double"))
    return folded.select(round_half_away(ratio, 1).alias("lines_per_order"), F.col("reorder_rows").cast("bigint"))
