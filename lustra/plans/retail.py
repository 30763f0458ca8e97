"""Retail jobs: measures, wide views and the business questions of the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.operators import retail as ops
from lustra.plans.sql_parts import (
    CUR_LINES, CUR_PURCHASES, CUR_SHOPPERS, CUR_STOCK, REV_LINES, SALES, strip_sql,
)
from lustra.sources.feeds import Feeds


REVENUE_BY_CATEGORY_SQL = f"""
WITH {CUR_LINES}, {REV_LINES}
SELECT p.category, CAST(SUM(l.rev) AS DOUBLE) AS total_revenue
FROM rev_lines l JOIN products p USING (product_id)
GROUP BY p.category
"""


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total line revenue per product category."""
    f = Feeds(spark, folder)
    return ops.revenue_by_category(f.purchase_lines, f.products)


TOP_CUSTOMERS_SQL = f"""
WITH {SALES}, {CUR_SHOPPERS}
SELECT s.customer_id, s.first_name, s.last_name, s.loyalty_tier, CAST(SUM(l.rev) AS DOUBLE) AS lifetime_spend
FROM rev_lines l JOIN cur_purchases p USING (order_id) JOIN cur_shoppers s ON p.customer_id = s.customer_id
GROUP BY ALL
ORDER BY lifetime_spend DESC NULLS LAST, customer_id
LIMIT 10
"""


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest lifetime line revenue."""
    f = Feeds(spark, folder)
    return ops.top_customers(f.purchase_lines, f.purchases, f.shoppers, n=10)


MONTHLY_REVENUE_SQL = f"""
WITH {SALES}
SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS order_month, CAST(SUM(l.rev) AS DOUBLE) AS monthly_revenue
FROM rev_lines l JOIN cur_purchases p USING (order_id)
GROUP BY 1
"""


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue per calendar month of the order date."""
    f = Feeds(spark, folder)
    return ops.monthly_revenue(f.purchase_lines, f.purchases)


MONTHLY_REVENUE_FOR_YEAR_SQL = f"""
WITH {SALES}
SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS order_month, CAST(SUM(l.rev) AS DOUBLE) AS monthly_revenue
FROM rev_lines l JOIN cur_purchases p USING (order_id)
WHERE p.order_date >= DATE '2024-01-01' AND p.order_date < DATE '2025-01-01'
GROUP BY 1
"""


def monthly_revenue_for_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly line revenue within the calendar year 2024."""
    f = Feeds(spark, folder)
    return ops.monthly_revenue_for_year(f.purchase_lines, f.purchases, year=2024)


REORDER_LIST_SQL = f"""
WITH {CUR_STOCK}
SELECT i.store_id, s.store_name, s.store_type, i.product_id, p.product_name, p.category,
       i.quantity_on_hand, i.reorder_point
FROM cur_stock i JOIN stores s USING (store_id) JOIN products p USING (product_id)
WHERE i.needs_reorder
"""


def reorder_list(spark: SparkSession, folder: str) -> DataFrame:
    """Products needing reorder at each store."""
    f = Feeds(spark, folder)
    return ops.reorder_list(f.stock_levels, f.stores, f.products)


REVENUE_BY_CHANNEL_SQL = f"""
WITH {SALES}
SELECT p.channel, COUNT(DISTINCT l.order_id) AS total_orders, CAST(SUM(l.rev) AS DOUBLE) AS total_revenue
FROM rev_lines l JOIN cur_purchases p USING (order_id)
GROUP BY p.channel
"""


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and line revenue per channel."""
    f = Feeds(spark, folder)
    return ops.revenue_by_channel(f.purchase_lines, f.purchases)


AOV_BY_TIER_SQL = f"""
WITH {SALES}, {CUR_SHOPPERS}
SELECT s.loyalty_tier, COUNT(DISTINCT l.order_id) AS order_count,
       CAST(SUM(l.rev) AS DOUBLE) / CAST(COUNT(DISTINCT l.order_id) AS DOUBLE) AS avg_order_value
FROM rev_lines l JOIN cur_purchases p USING (order_id) JOIN cur_shoppers s ON p.customer_id = s.customer_id
GROUP BY s.loyalty_tier
"""


def aov_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Average order value per loyalty tier."""
    f = Feeds(spark, folder)
    return ops.aov_by_tier(f.purchase_lines, f.purchases, f.shoppers)


TOP_BRANDS_SQL = f"""
WITH {CUR_LINES}, {REV_LINES}
SELECT {strip_sql('p.brand')} AS brand, CAST(SUM(l.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(l.rev) AS DOUBLE) AS total_revenue
FROM rev_lines l JOIN products p USING (product_id)
GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST, brand
LIMIT 10
"""


def top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The ten brands with the highest line revenue."""
    f = Feeds(spark, folder)
    return ops.top_brands(f.purchase_lines, f.products, n=10)


TOP_PRODUCTS_SQL = f"""
WITH {CUR_LINES}, {REV_LINES}
SELECT p.product_id, p.product_name, {strip_sql('p.brand')} AS brand, CAST(SUM(l.rev) AS DOUBLE) AS total_revenue
FROM rev_lines l JOIN products p USING (product_id)
GROUP BY p.product_id, p.product_name, p.brand
ORDER BY total_revenue DESC NULLS LAST, product_id
LIMIT 10
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest line revenue."""
    f = Feeds(spark, folder)
    return ops.top_products(f.purchase_lines, f.products, n=10)


TOP_STORE_BY_AOV_SQL = f"""
WITH {SALES}
SELECT s.store_id, s.store_name, COUNT(DISTINCT l.order_id) AS order_count,
       CAST(SUM(l.rev) AS DOUBLE) / CAST(COUNT(DISTINCT l.order_id) AS DOUBLE) AS avg_order_value
FROM rev_lines l JOIN cur_purchases p USING (order_id) JOIN stores s ON p.store_id = s.store_id
WHERE p.channel = 'in-store'
GROUP BY s.store_id, s.store_name
ORDER BY avg_order_value DESC NULLS LAST, store_id
LIMIT 1
"""


def top_store_by_aov(spark: SparkSession, folder: str) -> DataFrame:
    """The store with the highest average in-store order value."""
    f = Feeds(spark, folder)
    return ops.top_store_by_aov(f.purchase_lines, f.purchases, f.stores, n=1)


SPEND_BY_TIER_SQL = f"""
WITH {SALES}, {CUR_SHOPPERS}
SELECT s.loyalty_tier, COUNT(DISTINCT s.customer_id) AS buyers, COUNT(DISTINCT l.order_id) AS orders,
       CAST(SUM(l.rev) AS DOUBLE) AS revenue,
       CAST(SUM(l.rev) AS DOUBLE) / CAST(COUNT(DISTINCT s.customer_id) AS DOUBLE) AS revenue_per_buyer
FROM rev_lines l JOIN cur_purchases p USING (order_id) JOIN cur_shoppers s ON p.customer_id = s.customer_id
GROUP BY s.loyalty_tier
"""


def spend_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, orders, revenue and revenue per buyer per loyalty tier."""
    f = Feeds(spark, folder)
    return ops.spend_by_tier(f.purchase_lines, f.purchases, f.shoppers)


ORGANIC_SHARE_SQL = f"""
WITH {CUR_LINES}, {REV_LINES},
t AS (
  SELECT CAST(SUM(CASE WHEN p.is_organic THEN l.rev END) AS DOUBLE) AS organic_revenue,
         CAST(SUM(l.rev) AS DOUBLE) AS total_revenue
  FROM rev_lines l JOIN products p USING (product_id)
)
SELECT organic_revenue, total_revenue,
       CASE WHEN total_revenue <> 0 THEN 100.0 * organic_revenue / total_revenue END AS organic_pct
FROM t
"""


def organic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of line revenue from organic products."""
    f = Feeds(spark, folder)
    return ops.organic_share(f.purchase_lines, f.products)


CATEGORY_BY_CHANNEL_SQL = f"""
WITH {SALES},
g AS (
  SELECT p.channel, pr.category, CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.rev) AS DOUBLE) AS revenue
  FROM rev_lines l JOIN cur_purchases p USING (order_id) JOIN products pr ON l.product_id = pr.product_id
  GROUP BY 1, 2
)
SELECT channel, category, units, revenue,
       CAST(rank() OVER (PARTITION BY channel ORDER BY units DESC NULLS LAST) AS INTEGER) AS units_rank
FROM g
"""


def category_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per channel and category, ranked by units within the channel."""
    f = Feeds(spark, folder)
    return ops.category_by_channel(f.purchase_lines, f.purchases, f.products)


STORES_BY_REORDERS_SQL = f"""
WITH {CUR_STOCK}
SELECT s.store_id, s.store_name, COUNT(*) AS reorder_count
FROM cur_stock i JOIN stores s USING (store_id)
WHERE i.needs_reorder
GROUP BY s.store_id, s.store_name
ORDER BY reorder_count DESC, store_id
LIMIT 10
"""


def stores_by_reorders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stores with the most products needing reorder."""
    f = Feeds(spark, folder)
    return ops.stores_by_reorders(f.stock_levels, f.stores, n=10)


TOP_RATED_BRANDS_SQL = f"""
SELECT {strip_sql('brand')} AS brand,
       CAST(SUM(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / CAST(COUNT(rating) AS DOUBLE) AS avg_rating,
       COUNT(rating) AS rated_products
FROM products
WHERE rating IS NOT NULL
GROUP BY 1
ORDER BY avg_rating DESC, rated_products DESC, brand
LIMIT 10
"""


def top_rated_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The ten brands with the highest mean product rating."""
    f = Feeds(spark, folder)
    return ops.top_rated_brands(f.products, n=10)


BASKET_SIZE_SQL = f"""
WITH {CUR_LINES}, {CUR_PURCHASES}, {CUR_SHOPPERS},
o AS (SELECT order_id, SUM(quantity) AS units, COUNT(*) AS lines FROM cur_lines GROUP BY order_id)
SELECT p.channel, s.loyalty_tier, COUNT(*) AS orders,
       CAST(SUM(o.units) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_units,
       CAST(SUM(o.lines) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_lines
FROM o JOIN cur_purchases p USING (order_id) JOIN cur_shoppers s ON p.customer_id = s.customer_id
GROUP BY 1, 2
"""


def basket_size(spark: SparkSession, folder: str) -> DataFrame:
    """Mean units and lines per order by channel and loyalty tier."""
    f = Feeds(spark, folder)
    return ops.basket_size(f.purchase_lines, f.purchases, f.shoppers)


REVENUE_BY_STATE_SQL = f"""
WITH {SALES}, {CUR_SHOPPERS}
SELECT s.state, CAST(SUM(l.rev) AS DOUBLE) AS revenue
FROM rev_lines l JOIN cur_purchases p USING (order_id) JOIN cur_shoppers s ON p.customer_id = s.customer_id
GROUP BY s.state
"""


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue per state of the buying customer."""
    f = Feeds(spark, folder)
    return ops.revenue_by_state(f.purchase_lines, f.purchases, shoppers=f.shoppers, basis="customer")


REVENUE_BY_STORE_STATE_SQL = f"""
WITH {SALES}
SELECT s.state, CAST(SUM(l.rev) AS DOUBLE) AS revenue, COUNT(DISTINCT s.store_id) AS stores
FROM rev_lines l JOIN cur_purchases p USING (order_id) JOIN stores s ON p.store_id = s.store_id
WHERE p.channel = 'in-store'
GROUP BY s.state
"""


def revenue_by_store_state(spark: SparkSession, folder: str) -> DataFrame:
    """In-store line revenue per state of the selling store."""
    f = Feeds(spark, folder)
    return ops.revenue_by_state(f.purchase_lines, f.purchases, stores=f.stores, basis="store")


ORDER_COUNT_SQL = "SELECT COUNT(DISTINCT order_id) AS order_count FROM purchases"


def order_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct orders there are."""
    return ops.order_count(Feeds(spark, folder).purchases)


REVENUE_RECONCILIATION_SQL = f"""
WITH {SALES},
withorder AS (SELECT l.*, p.order_date, p.channel FROM rev_lines l JOIN cur_purchases p USING (order_id))
SELECT 'all_lines' AS view, CAST(SUM(rev) AS DOUBLE) AS revenue, COUNT(*) AS line_count FROM rev_lines
UNION ALL
SELECT 'by_category', CAST(SUM(rev) AS DOUBLE), COUNT(*) FROM rev_lines WHERE product_id IN (SELECT product_id FROM products)
UNION ALL
SELECT 'by_month', CAST(SUM(rev) AS DOUBLE), COUNT(*) FROM withorder WHERE order_date IS NOT NULL
UNION ALL
SELECT 'by_channel', CAST(SUM(rev) AS DOUBLE), COUNT(*) FROM withorder WHERE channel IS NOT NULL
UNION ALL
SELECT 'order_totals', CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE), CAST(NULL AS BIGINT) FROM cur_purchases
"""


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue through each view, against the order-level totals."""
    f = Feeds(spark, folder)
    return ops.revenue_reconciliation(f.purchase_lines, f.purchases, f.products)


LINE_REVENUE_SQL = f"""
WITH {CUR_LINES}, {REV_LINES}
SELECT order_item_id, order_id, CAST(rev AS DOUBLE) AS revenue FROM rev_lines
"""


def line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue of every order line."""
    return ops.line_revenue_table(Feeds(spark, folder).purchase_lines)


ONLINE_ORDERS_SQL = f"WITH {CUR_PURCHASES} SELECT * FROM cur_purchases WHERE channel = 'online'"
IN_STORE_ORDERS_SQL = f"WITH {CUR_PURCHASES} SELECT * FROM cur_purchases WHERE channel = 'in-store'"


def online_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The current online orders."""
    return ops.online_orders(Feeds(spark, folder).purchases)


def in_store_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The current in-store orders."""
    return ops.in_store_orders(Feeds(spark, folder).purchases)


SALES_ENRICHED_SQL = f"""
WITH {SALES}, {CUR_SHOPPERS}
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount_pct,
       CAST(l.rev AS DOUBLE) AS revenue, p.customer_id, p.store_id, p.order_date, p.payment_method, p.channel,
       pr.product_name, pr.category, pr.is_organic, {strip_sql('pr.brand')} AS brand,
       s.loyalty_tier, s.state AS customer_state, st.store_name, st.store_type, st.state AS store_state
FROM rev_lines l JOIN cur_purchases p USING (order_id)
JOIN products pr ON l.product_id = pr.product_id
LEFT JOIN cur_shoppers s ON p.customer_id = s.customer_id
LEFT JOIN stores st ON p.store_id = st.store_id
"""


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales view."""
    f = Feeds(spark, folder)
    return ops.sales_enriched(f.purchase_lines, f.purchases, f.products, f.shoppers, f.stores)


INVENTORY_ENRICHED_SQL = f"""
WITH {CUR_STOCK}
SELECT i.store_id, i.product_id, s.store_name, s.store_type, s.state AS store_state, p.product_name, p.category,
       i.quantity_on_hand, i.reorder_point, i.needs_reorder, i.last_restocked_date
FROM cur_stock i JOIN stores s USING (store_id) JOIN products p USING (product_id)
"""


def inventory_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The wide stock view."""
    f = Feeds(spark, folder)
    return ops.inventory_enriched(f.stock_levels, f.stores, f.products)


STOCK_VALUE_BY_STORE_SQL = f"""
WITH {CUR_STOCK}
SELECT s.store_id, s.store_name, p.category, CAST(SUM(i.quantity_on_hand) AS BIGINT) AS units_on_hand,
       CAST(SUM(CAST(p.unit_price AS DECIMAL(18,2)) * i.quantity_on_hand) AS DOUBLE) AS stock_value,
       COUNT(*) FILTER (WHERE i.quantity_on_hand < 0) AS negative_rows
FROM cur_stock i JOIN stores s USING (store_id) JOIN products p USING (product_id)
GROUP BY 1, 2, 3
"""


def stock_value_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stock on hand valued at list price per store and category."""
    f = Feeds(spark, folder)
    return ops.stock_value_by_store(f.stock_levels, f.stores, f.products)


LATE_LINES_BY_STORE_SQL = f"""
WITH {SALES}
SELECT s.store_id, s.store_name, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE l.loaded_at >= CAST(p.order_date + 4 AS TIMESTAMP)) AS late_lines,
       CAST(COUNT(*) FILTER (WHERE l.loaded_at >= CAST(p.order_date + 4 AS TIMESTAMP)) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS late_share
FROM rev_lines l JOIN cur_purchases p USING (order_id) JOIN stores s ON p.store_id = s.store_id
WHERE p.channel = 'in-store'
GROUP BY 1, 2
"""


def late_lines_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, the share of in-store lines that landed after the daily cut-off."""
    f = Feeds(spark, folder)
    return ops.late_lines_by_store(f.purchase_lines, f.purchases, f.stores)


#: The days whose sales give the current rate: the last 90 of the feeds.
RATE_DAYS = ("2024-10-03", "2024-12-31")

STOCK_COVER_SQL = f"""
WITH {CUR_STOCK}, {CUR_PURCHASES}, {CUR_LINES},
sold AS (
  SELECT p.store_id, l.product_id, SUM(l.quantity) AS units
  FROM cur_lines l JOIN cur_purchases p USING (order_id)
  WHERE p.channel = 'in-store' AND CAST(p.order_date AS DATE) BETWEEN DATE '{RATE_DAYS[0]}' AND DATE '{RATE_DAYS[1]}'
  GROUP BY 1, 2)
SELECT k.store_id, k.product_id, k.quantity_on_hand, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN coalesce(s.units, 0) <> 0 THEN CAST(90 * greatest(k.quantity_on_hand, 0) AS DOUBLE) / CAST(s.units AS DOUBLE) END AS days_of_cover
FROM cur_stock k LEFT JOIN sold s ON k.store_id = s.store_id AND k.product_id = s.product_id
"""


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """How many days each store's stock of a product lasts at its recent in-store sales rate."""
    f = Feeds(spark, folder)
    return ops.stock_cover(f.stock_levels, f.purchases, f.purchase_lines, *RATE_DAYS)
