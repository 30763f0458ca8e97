"""Profiling and data-quality jobs over the raw retail feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.operators import profile as prof
from lustra.operators import quality
from lustra.plans.sql_parts import (
    CUR_LINES, CUR_PURCHASES, CUR_SHOPPERS, CUR_STOCK, label_sql, round_sql, strip_sql,
)
from lustra.sources import catalog
from lustra.sources.feeds import RAW_FEEDS, Feeds

PROFILE_CUSTOMERS_SQL = f"""
WITH {CUR_SHOPPERS}
SELECT loyalty_tier, preferred_channel, COUNT(*) AS customer_count FROM cur_shoppers GROUP BY 1, 2
"""


def profile_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per loyalty tier and preferred channel."""
    return prof.profile_customers(Feeds(spark, folder).shoppers)


def _mean_sql(col: str, kind: str = "DECIMAL(18,4)") -> str:
    return f"(CAST(SUM(CAST({col} AS {kind})) AS DOUBLE) / CAST(COUNT({col}) AS DOUBLE))"


PROFILE_PRODUCTS_SQL = f"""
SELECT category, COUNT(*) AS product_count, {round_sql(_mean_sql('unit_price'), 2)} AS avg_price,
       {round_sql(_mean_sql('rating'), 1)} AS avg_rating
FROM products GROUP BY category
"""


def profile_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: product count, mean price and mean rating."""
    return prof.profile_products(Feeds(spark, folder).products)


PROFILE_STORES_SQL = f"""
SELECT store_type, state, COUNT(*) AS store_count, {round_sql(_mean_sql('square_footage', 'BIGINT'), 0)} AS avg_sqft
FROM stores GROUP BY 1, 2
"""


def profile_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Per format and state: store count and mean floor area."""
    return prof.profile_stores(Feeds(spark, folder).stores)


PROFILE_ORDERS_SQL = f"""
WITH {CUR_PURCHASES}
SELECT channel, payment_method, COUNT(*) AS order_count, {round_sql(_mean_sql('total_amount'), 2)} AS avg_total,
       {round_sql('CAST(SUM(CAST(discount_amount AS DECIMAL(18,2))) AS DOUBLE)', 2)} AS total_discounts
FROM cur_purchases GROUP BY 1, 2
"""


def profile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and payment method: orders, mean total and total discounts."""
    return prof.profile_orders(Feeds(spark, folder).purchases)


PROFILE_ORDER_ITEMS_SQL = f"""
WITH {CUR_LINES}
SELECT p.category, COUNT(*) AS items_sold, {round_sql(_mean_sql('l.unit_price'), 2)} AS avg_unit_price,
       {round_sql('100.0 * ' + _mean_sql('l.discount_pct'), 1)} AS avg_discount_pct
FROM cur_lines l JOIN products p USING (product_id) GROUP BY p.category
"""


def profile_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: lines sold, mean unit price and mean discount percentage."""
    f = Feeds(spark, folder)
    return prof.profile_order_items(f.purchase_lines, f.products)


PROFILE_INVENTORY_SQL = f"""
WITH {CUR_STOCK}
SELECT s.store_type, COUNT(*) AS sku_count, {round_sql(_mean_sql('i.quantity_on_hand', 'BIGINT'), 0)} AS avg_qty,
       COUNT(*) FILTER (WHERE i.needs_reorder) AS needs_reorder_count
FROM cur_stock i JOIN stores s USING (store_id) GROUP BY s.store_type
"""


def profile_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per store format: stocked rows, mean quantity and rows needing reorder."""
    f = Feeds(spark, folder)
    return prof.profile_inventory(f.stock_levels, f.stores)


PROFILE_TOTALS_SQL = f"""
WITH {CUR_STOCK},
c AS (SELECT (SELECT COUNT(DISTINCT order_item_id) FROM purchase_lines) AS lines,
             (SELECT COUNT(DISTINCT order_id) FROM purchases) AS orders,
             (SELECT COUNT(*) FROM cur_stock WHERE needs_reorder) AS reorder_rows)
SELECT CASE WHEN orders > 0 THEN {round_sql('(CAST(lines AS DOUBLE) / CAST(orders AS DOUBLE))', 1)} END AS lines_per_order,
       CAST(reorder_rows AS BIGINT) AS reorder_rows
FROM c
"""


def profile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per order and stock rows needing reorder."""
    f = Feeds(spark, folder)
    return prof.profile_totals(f.purchase_lines, f.purchases, f.stock_levels)


def _repeats(table: str, cols: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'repeated_rows' AS \"check\", "
            f"CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM {table} GROUP BY {cols})")


def _superseded(table: str, cols: str, keys: str) -> str:
    return (f"SELECT '{table}', 'superseded', CAST(COALESCE(SUM(v - 1), 0) AS BIGINT) FROM "
            f"(SELECT COUNT(*) AS v FROM (SELECT DISTINCT {cols} FROM {table}) GROUP BY {keys})")


_SHOPPER_COLS = "customer_id, first_name, last_name, email, loyalty_tier, preferred_channel, skin_type, city, state, signup_date, updated_at"
_PURCHASE_COLS = "order_id, customer_id, channel, store_id, order_date, payment_method, total_amount, discount_amount, loaded_at"
_LINE_COLS = "order_item_id, order_id, product_id, quantity, unit_price, discount_pct, loaded_at"
_STOCK_COLS = "store_id, product_id, quantity_on_hand, reorder_point, last_restocked_date, needs_reorder, counted_at"

FEED_QUALITY_REPORT_SQL = f"""
WITH cur_p AS (
  SELECT *, {label_sql('channel')} AS clean_channel FROM purchases
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), {CUR_STOCK}, items AS (SELECT DISTINCT ON (order_item_id) * FROM purchase_lines)
{_repeats('shoppers', _SHOPPER_COLS)}
UNION ALL {_superseded('shoppers', _SHOPPER_COLS, 'customer_id')}
UNION ALL SELECT 'shoppers', 'null_email', COUNT(*) FILTER (WHERE email IS NULL) FROM shoppers
UNION ALL SELECT 'products', 'padded_brand', COUNT(*) FILTER (WHERE brand <> {strip_sql('brand')}) FROM products
UNION ALL {_repeats('purchases', _PURCHASE_COLS)}
UNION ALL {_superseded('purchases', _PURCHASE_COLS, 'order_id')}
UNION ALL SELECT 'purchases', 'bad_channel', COUNT(*) FILTER (WHERE clean_channel NOT IN ('online', 'in-store')) FROM cur_p
UNION ALL SELECT 'purchases', 'store_mismatch', COUNT(*) FILTER (WHERE (clean_channel = 'in-store' AND store_id IS NULL) OR (clean_channel = 'online' AND store_id IS NOT NULL)) FROM cur_p
UNION ALL SELECT 'purchases', 'unknown_customer', COUNT(*) FROM cur_p WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
UNION ALL {_repeats('purchase_lines', _LINE_COLS)}
UNION ALL SELECT 'purchase_lines', 'orphan_order', COUNT(*) FROM items WHERE order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)
UNION ALL SELECT 'purchase_lines', 'unknown_product', COUNT(*) FROM items WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'purchase_lines', 'zero_quantity', COUNT(*) FILTER (WHERE quantity = 0) FROM items
UNION ALL {_repeats('stock_levels', _STOCK_COLS)}
UNION ALL {_superseded('stock_levels', _STOCK_COLS, 'store_id, product_id')}
UNION ALL SELECT 'stock_levels', 'negative_stock', COUNT(*) FILTER (WHERE quantity_on_hand < 0) FROM cur_stock
"""


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of dirt in the raw retail feeds."""
    f = Feeds(spark, folder)
    return quality.feed_quality_report(f.shoppers, f.products, f.purchases, f.purchase_lines, f.stock_levels)


_KEYS = {
    "shoppers": "customer_id", "products": "product_id", "stores": "store_id", "purchases": "order_id",
    "purchase_lines": "order_item_id", "stock_levels": "store_id", "doc_files": "path",
    "chat_items": "conv_id", "answer_runs": "run_id",
}

KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(SUM(n) AS BIGINT) AS row_count,
       CAST(COALESCE(SUM(n) FILTER (WHERE {k} IS NULL), 0) AS BIGINT) AS null_keys,
       COUNT(*) FILTER (WHERE {k} IS NOT NULL AND n > 1) AS repeated_keys,
       COALESCE(SUM(n) FILTER (WHERE {k} IS NULL), 0) = 0 AND COUNT(*) FILTER (WHERE {k} IS NOT NULL AND n > 1) = 0 AS passed
FROM (SELECT {k}, COUNT(*) AS n FROM {t} GROUP BY {k})"""
    for t, k in _KEYS.items()
)


def key_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated keys of the first column of every raw table."""
    f = Feeds(spark, folder)
    parts = [quality.key_check(f.read(t), t, k) for t, k in _KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in RAW_FEEDS
)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the nine raw tables, in one job."""
    f = Feeds(spark, folder)
    return catalog.table_row_counts({t: f.read(t) for t in RAW_FEEDS})


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """A 20-row preview of the order headers projected on id, channel and date."""
    return catalog.table_scan(Feeds(spark, folder).purchases, ["order_id", "channel", "order_date"], limit=20)


SQL_FUNCTION_SQL = """
SELECT order_id, total_amount + discount_amount AS gross_amount FROM purchases
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
"""


def sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Registers ``add_amounts`` and applies it to every current order."""
    from lustra.functions.sql import add_amounts_gross
    return add_amounts_gross(spark, Feeds(spark, folder).purchases)
