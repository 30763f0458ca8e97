"""Jobs on membership history, products bought together and holiday demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.operators import periods, shopping
from lustra.plans.sql_parts import SALES
from lustra.sources.catalog import publish_table
from lustra.sources.feeds import Feeds

HOLIDAY_MONTHS = ["2024-11-01", "2024-12-01"]

SHOPPER_HISTORY_SQL = f"""
WITH {SALES},
versions AS (SELECT customer_id, loyalty_tier, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
    row_number() OVER (PARTITION BY customer_id ORDER BY updated_at) AS n FROM (SELECT DISTINCT * FROM shoppers)),
per_order AS (SELECT p.order_id, p.customer_id, CAST(p.order_date AS TIMESTAMP) AS day, SUM(l.rev) AS rev
    FROM cur_purchases p LEFT JOIN rev_lines l USING (order_id) GROUP BY ALL)
SELECT v.customer_id, v.loyalty_tier, v.valid_from, v.valid_to, COUNT(o.order_id) AS orders,
    coalesce(CAST(SUM(o.rev) AS DOUBLE), 0) AS revenue
FROM versions v LEFT JOIN per_order o ON v.customer_id = o.customer_id AND (v.n = 1 OR v.valid_from <= o.day)
    AND (v.valid_to IS NULL OR o.day < v.valid_to)
GROUP BY ALL
"""


def shopper_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's versions with the orders booked to each; published as ``lustra_members.history``."""
    f = Feeds(spark, folder)
    history = shopping.shopper_history(f.shoppers, f.purchases, f.purchase_lines)
    return publish_table(spark, history, "lustra_members.history", "Member versions with the orders placed under each", {
        "customer_id": "Member", "loyalty_tier": "Tier held", "valid_from": "When the version came into force",
        "valid_to": "When the next version replaced it; NULL for the newest", "orders": "Orders placed meanwhile",
        "revenue": "Line revenue of those orders in dollars",
    })


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM (SELECT DISTINCT ON (order_item_id) * FROM purchase_lines)
    WHERE quantity > 0 AND product_id IN (SELECT product_id FROM products)),
c AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.product_id, y.product_id AS other_id, COUNT(*) AS orders_together
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
s AS (SELECT t.product_id, t.other_id, orders_together, orders_together / p.n AS confidence,
    orders_together - p.n * o.n / (SELECT COUNT(DISTINCT order_id) FROM b) AS excess
    FROM t JOIN c p ON p.product_id = t.product_id JOIN c o ON o.product_id = t.other_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY excess DESC, orders_together DESC, other_id) AS INTEGER) AS rank,
    other_id, orders_together, confidence, excess FROM s WHERE excess > 0 QUALIFY rank <= 5
"""


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often bought with each product beyond chance."""
    f = Feeds(spark, folder)
    return shopping.bought_together(f.purchase_lines, f.products)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units that each product is expected to sell in the holiday months, beside the units it sold.

    The forecast is published as ``lustra_demand.holiday_forecast`` and its error per month as
    ``lustra_demand.forecast_error``.
    """
    f = Feeds(spark, folder)
    units = shopping.monthly_units(f.purchase_lines, f.purchases)
    model = publish_table(spark, shopping.demand_model(units, f.products, HOLIDAY_MONTHS), "lustra_demand.holiday_forecast",
                          "Expected units per product and holiday month")
    out = model.join(units, ["product_id", "month"], "left").select(
        "product_id", "month", "forecast_units", F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"))
    error = out.groupBy("month").agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("absolute_error"), F.sum("actual_units").alias("units"))
    publish_table(spark, error, "lustra_demand.forecast_error", "Absolute forecast error in units per month")
    return out


def buyers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers bought in any run of months and what their orders were typically worth.

    The monthly summaries are published as ``lustra_orders.monthly_summary``; every period is answered
    from them, without reading the orders again.
    """
    f = Feeds(spark, folder)
    stored = publish_table(spark, periods.monthly_summaries(f.purchases, f.purchase_lines), "lustra_orders.monthly_summary",
                           "Orders per month, with sketches that merge over months", {
        "month": "First day of the month", "orders": "Orders with lines", "buyers": "HyperLogLog sketch of the customers",
        "order_values": "KLL sketch of the order values in dollars",
    })
    return periods.periods(stored)
