"""How members and products relate over time: membership history, products bought together, and a
forecast of holiday demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lustra.functions.money import line_revenue
from lustra.operators.current import current_lines, current_purchases


def shopper_history(shoppers: DataFrame, purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per version of a member with the orders placed, and their revenue, while it was in force.

    A version holds from its ``updated_at`` until the next one; orders before the first version
    belong to the first, so each order of a known member counts once. Orders are summed per member
    and day before they meet the versions, which keeps the shared guest account small.
    """
    per_order = current_lines(lines).groupBy("order_id").agg(F.sum(line_revenue()).alias("rev"))
    days = (
        current_purchases(purchases).select("order_id", "customer_id", "order_date")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id", F.col("order_date").cast("timestamp_ntz").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev"))
    )
    in_time = Window.partitionBy("customer_id").orderBy("updated_at")
    versions = shoppers.distinct().select(
        "customer_id", "loyalty_tier", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(in_time).alias("valid_to"), (F.row_number().over(in_time) == 1).alias("_first"),
    )
    v, d = versions.alias("v"), days.alias("d")
    in_force = (
        (F.col("v.customer_id") == F.col("d.customer_id"))
        & (F.col("_first") | (F.col("valid_from") <= F.col("day")))
        & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    )
    return v.join(d, in_force, "left").groupBy("v.customer_id", "loyalty_tier", "valid_from", "valid_to").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("rev").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def bought_together(lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """For every product, the ``n`` others that share most baskets with it beyond chance.

    ``excess`` is the number of shared baskets less the number expected if products were bought
    independently. A product counts once per basket, so a basket holds no more pairs than the
    catalog does, and pairs are counted before they are shuffled.
    """
    baskets = (
        current_lines(lines).filter(F.col("quantity") > 0).select("order_id", "product_id")
        .join(products.select("product_id"), "product_id", "left_semi").distinct()
    )
    size = baskets.agg(F.count_distinct("order_id").alias("baskets"))
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    one, two = baskets, baskets.withColumnRenamed("product_id", "other_id")
    together = (
        one.join(two, "order_id").filter("product_id <> other_id")
        .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    others = each.select(F.col("product_id").alias("other_id"), F.col("orders").alias("other_orders"))
    # The number of baskets is a single row.
    scored = together.join(each, "product_id").join(others, "other_id").crossJoin(F.broadcast(size)).select(
        "product_id", "other_id", "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("confidence"),
        (F.col("orders_together") - F.col("orders") * F.col("other_orders") / F.col("baskets")).alias("excess"),
    ).filter("excess > 0")
    best = Window.partitionBy("product_id").orderBy(F.desc("excess"), F.desc("orders_together"), "other_id")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n).select(
        "product_id", "rank", "other_id", "orders_together", "confidence", "excess")


def monthly_units(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units sold per product and calendar month of the order: ``product_id, month, units``."""
    orders = current_purchases(purchases).select("order_id", F.trunc("order_date", "month").alias("month"))
    return current_lines(lines).join(orders, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))


def demand_model(units: DataFrame, products: DataFrame, months: list[str]) -> DataFrame:
    """Expected units per product in each of ``months``, learnt from the months before the first.

    Sales are taken as a level per product times a season per calendar month. The season is a
    month's share of all units relative to the mean month, from the latest full year before; the
    level is the product's units over the seasons that it was on sale in, so quiet products borrow
    the season of the whole assortment and are not judged by a single month.
    """
    start = F.lit(months[0]).cast("date")
    known = units.filter(F.col("month") < start)
    totals = known.groupBy("month").agg(F.sum("units").alias("units"))
    year = F.year(start) - 1
    last_year = totals.filter(F.year("month") == year)
    seasons = last_year.crossJoin(F.broadcast(last_year.agg(F.avg("units").alias("mean")))).select(
        F.month("month").alias("calendar"), F.try_divide("units", "mean").alias("season"))
    weight = totals.join(F.broadcast(seasons), F.month("month") == F.col("calendar")).agg(F.sum("season").alias("weight"))
    levels = known.groupBy("product_id").agg(F.sum("units").alias("units")).crossJoin(F.broadcast(weight)).select(
        "product_id", F.try_divide("units", "weight").alias("level"))
    wanted = F.explode(F.array(*[F.lit(m).cast("date") for m in months])).alias("month")
    return (
        products.select("product_id", wanted).join(levels, "product_id", "left")
        .join(F.broadcast(seasons), F.month("month") == F.col("calendar"), "left")
        .select("product_id", "month",
                F.greatest(F.coalesce(F.col("level") * F.coalesce("season", F.lit(1.0)), F.lit(0.0)), F.lit(0.0)).alias("forecast_units"))
    )
