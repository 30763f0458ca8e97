"""Current rows of versioned, re-delivered feeds.

Feeds arrive with exact repeats and with later versions of the same key. Every job reads the
current version: the row with the latest version timestamp per key. The reduction is a window
``row_number`` filtered to 1, which Spark plans as a partial group limit before the shuffle, so
each task keeps only its newest row per key before anything crosses the network, and a key with
very many versions never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lustra.functions.text import clean_label


def latest(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (ties are exact copies)."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def once(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for feeds whose rows equal in the key are copies."""
    return df.dropDuplicates(keys)


def current_purchases(purchases: DataFrame) -> DataFrame:
    """Latest version of each order header."""
    return latest(purchases, ["order_id"], "loaded_at")


def current_purchases_clean(purchases: DataFrame) -> DataFrame:
    """Latest order headers with the channel stripped and lower-cased."""
    cur = current_purchases(purchases)
    return cur.withColumn("channel", clean_label("channel"))


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """Latest version of each loyalty member."""
    return latest(shoppers, ["customer_id"], "updated_at")


def current_lines(lines: DataFrame) -> DataFrame:
    """Each order line once."""
    return once(lines, ["order_item_id"])


def current_stock(stock: DataFrame) -> DataFrame:
    """Latest shelf count per store and product."""
    return latest(stock, ["store_id", "product_id"], "counted_at")


def current_files(files: DataFrame) -> DataFrame:
    """Latest version of each file path, without paths whose latest version is a deletion."""
    return latest(files, ["path"], "modification_time").filter(~F.col("is_deleted"))
