"""Publishing jobs: one table with descriptions, and the six clean retail tables from the raw
feeds with a quarantine of the rows that may not be published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import clean_label, strip
from lustra.operators.current import current_lines, current_purchases, current_shoppers, current_stock
from lustra.operators.quality import require_unique_key
from lustra.plans.dictionary import column_descriptions
from lustra.plans.sql_parts import label_sql
from lustra.sources.catalog import publish_table
from lustra.sources.feeds import RETAIL_FEEDS, Feeds

PRODUCT_COMMENTS = {
    "product_id": "Catalog key",
    "brand": "Brand as delivered",
    "product_name": "Product name; names repeat across ids",
    "category": "One of seven categories",
    "subcategory": "Subcategory within the category",
    "unit_price": "List price in dollars",
    "is_organic": "Whether the product is certified organic",
    "rating": "Mean shopper rating, 2.5 to 5.0",
}

TABLE_PUBLISH_SQL = "SELECT * FROM products"


def table_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the catalog as ``lustra_catalog.products`` with its descriptions; read back."""
    products = Feeds(spark, folder).products
    return publish_table(spark, products, "lustra_catalog.products", "Product catalog", PRODUCT_COMMENTS)


def clean_feeds(f: Feeds) -> tuple[dict[str, DataFrame], DataFrame]:
    """Current, cleaned rows of the six retail feeds, and the quarantined rows with a reason."""
    shoppers = current_shoppers(f.shoppers).withColumns({
        "email": clean_label("email"), "first_name": strip("first_name"), "last_name": strip("last_name"),
    })
    products = f.products.withColumn("brand", strip("brand"))
    stores = f.stores
    purchases = current_purchases(f.purchases).withColumn("channel", clean_label("channel"))
    bad_channel = ~F.coalesce(F.col("channel").isin("online", "in-store"), F.lit(False))
    good_purchases = purchases.filter(~bad_channel)
    lines = current_lines(f.purchase_lines)
    line_ok = (
        lines.join(good_purchases.select("order_id").withColumn("_o", F.lit(True)), "order_id", "left")
        .join(products.select("product_id").withColumn("_p", F.lit(True)), "product_id", "left")
    )
    line_reason = F.when(F.col("_o").isNull(), F.lit("unknown_order")).when(F.col("_p").isNull(), F.lit("unknown_product"))
    stock = current_stock(f.stock_levels)
    stock_ok = (
        stock.join(stores.select("store_id").withColumn("_s", F.lit(True)), "store_id", "left")
        .join(products.select("product_id").withColumn("_p", F.lit(True)), "product_id", "left")
    )
    stock_reason = (
        F.when(F.col("quantity_on_hand") < 0, F.lit("negative_stock"))
        .when(F.col("_s").isNull(), F.lit("unknown_store"))
        .when(F.col("_p").isNull(), F.lit("unknown_product"))
    )
    lines_tagged = line_ok.withColumn("_reason", line_reason)
    stock_tagged = stock_ok.withColumn("_reason", stock_reason)
    published = {
        "shoppers": shoppers,
        "products": products,
        "stores": stores,
        "purchases": good_purchases,
        "purchase_lines": lines_tagged.filter(F.col("_reason").isNull()).select(*f.purchase_lines.columns),
        "stock_levels": stock_tagged.filter(F.col("_reason").isNull()).select(*f.stock_levels.columns),
    }

    def quarantine(table, df, reason):
        return df.select(F.lit(table).alias("table_name"), reason.alias("reason"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns if not c.startswith("_")])).alias("row"))

    quarantined = reduce(DataFrame.unionByName, [
        quarantine("purchases", purchases.filter(bad_channel), F.lit("bad_channel")),
        quarantine("purchase_lines", lines_tagged.filter(F.col("_reason").isNotNull()), F.col("_reason")),
        quarantine("stock_levels", stock_tagged.filter(F.col("_reason").isNotNull()), F.col("_reason")),
    ])
    return published, quarantined


def check_keys(f: Feeds) -> None:
    """Raise ``KeyCheckFailed`` unless the clean tables will have unique keys without NULLs.

    Versioned feeds are reduced to one row per key, so only their NULL keys can break this; the
    catalog and the stores are published as they come and are checked for repeats too.
    """
    require_unique_key(f.products, "products", "product_id")
    require_unique_key(f.stores, "stores", "store_id")
    for table, key in [("shoppers", "customer_id"), ("purchases", "order_id"), ("purchase_lines", "order_item_id"),
                       ("stock_levels", "store_id"), ("stock_levels", "product_id")]:
        require_unique_key(f.read(table).select(key).filter(F.col(key).isNull()), table, key)


def publish_clean_feeds(spark: SparkSession, folder: str, namespace: str = "lustra_clean") -> DataFrame:
    """Publish the six clean tables and the quarantine; one row of counts per raw table."""
    f = Feeds(spark, folder)
    check_keys(f)
    published, quarantined = clean_feeds(f)
    counts_pub = {}
    for name, df in published.items():
        back = publish_table(spark, df, f"{namespace}.{name}", f"Current, cleaned {name}", column_descriptions(name))
        counts_pub[name] = back
    q = publish_table(spark, quarantined, f"{namespace}.quarantine", "Rows kept out of the clean tables, with the reason")
    read = reduce(DataFrame.unionByName, [
        f.read(t).agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(t).alias("table_name"), "rows_read")
        for t in RETAIL_FEEDS
    ])
    pub = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows_published")).select(F.lit(t).alias("table_name"), "rows_published")
        for t, df in counts_pub.items()
    ])
    quar = q.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return (
        read.join(pub, "table_name", "left").join(quar, "table_name", "left")
        .select("table_name", "rows_read", "rows_published",
                F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined"))
    )


def retail_feed_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce, clean, validate and publish the six raw retail feeds; counts per table."""
    return publish_clean_feeds(spark, folder)


RETAIL_FEED_PUBLISH_SQL = f"""
WITH cs AS (SELECT * FROM shoppers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
cp AS (SELECT * REPLACE ({label_sql('channel')} AS channel) FROM purchases
       QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
gp AS (SELECT * FROM cp WHERE channel IN ('online', 'in-store')),
cl AS (SELECT DISTINCT ON (order_item_id) * FROM purchase_lines),
ck AS (SELECT * FROM stock_levels QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY counted_at DESC) = 1),
lp AS (SELECT * FROM cl WHERE order_id IN (SELECT order_id FROM gp) AND product_id IN (SELECT product_id FROM products)),
kp AS (SELECT * FROM ck WHERE quantity_on_hand >= 0 AND store_id IN (SELECT store_id FROM stores)
       AND product_id IN (SELECT product_id FROM products))
SELECT 'shoppers' AS table_name, (SELECT COUNT(*) FROM shoppers) AS rows_read, (SELECT COUNT(*) FROM cs) AS rows_published, CAST(0 AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM products), 0
UNION ALL SELECT 'stores', (SELECT COUNT(*) FROM stores), (SELECT COUNT(*) FROM stores), 0
UNION ALL SELECT 'purchases', (SELECT COUNT(*) FROM purchases), (SELECT COUNT(*) FROM gp), (SELECT COUNT(*) FROM cp) - (SELECT COUNT(*) FROM gp)
UNION ALL SELECT 'purchase_lines', (SELECT COUNT(*) FROM purchase_lines), (SELECT COUNT(*) FROM lp), (SELECT COUNT(*) FROM cl) - (SELECT COUNT(*) FROM lp)
UNION ALL SELECT 'stock_levels', (SELECT COUNT(*) FROM stock_levels), (SELECT COUNT(*) FROM kp), (SELECT COUNT(*) FROM ck) - (SELECT COUNT(*) FROM kp)
"""
