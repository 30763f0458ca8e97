"""The raw feeds of the retailer and its assistant, read with declared schemas.

Every feed is one Parquet dataset ``{folder}/{name}.parquet``. Reading with a declared schema
keeps column types stable when a feed file drifts, and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "shoppers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("preferred_channel", T.StringType()),
        T.StructField("skin_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("is_organic", T.BooleanType()),
        T.StructField("rating", T.DoubleType()),
    ]),
    "stores": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("square_footage", T.IntegerType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("opening_date", T.DateType()),
        T.StructField("manager_name", T.StringType()),
    ]),
    "purchases": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("discount_amount", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "purchase_lines": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "stock_levels": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity_on_hand", T.IntegerType()),
        T.StructField("reorder_point", T.IntegerType()),
        T.StructField("last_restocked_date", T.DateType()),
        T.StructField("needs_reorder", T.BooleanType()),
        T.StructField("counted_at", T.TimestampNTZType()),
    ]),
    "doc_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]),
    "chat_items": T.StructType([
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("item", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]),
    "answer_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("conv_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("expected_facts", T.ArrayType(T.StringType())),
        T.StructField("response", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("route", T.StringType()),
        T.StructField("attachments", T.ArrayType(T.StructType([
            T.StructField("sql", T.StringType()),
            T.StructField("text", T.StringType()),
        ]))),
        T.StructField("app_version", T.StringType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
    "passage_vectors": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
}

RETAIL_FEEDS = ("shoppers", "products", "stores", "purchases", "purchase_lines", "stock_levels")
RAW_FEEDS = RETAIL_FEEDS + ("doc_files", "chat_items", "answer_runs")


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(feed_path(folder, name))


class Feeds:
    """Lazily read feeds of one folder; each property is a DataFrame over one feed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.folder, name)

    @cached_property
    def shoppers(self) -> DataFrame:
        return self.read("shoppers")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def stores(self) -> DataFrame:
        return self.read("stores")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.read("purchases")

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return self.read("purchase_lines")

    @cached_property
    def stock_levels(self) -> DataFrame:
        return self.read("stock_levels")

    @cached_property
    def doc_files(self) -> DataFrame:
        return self.read("doc_files")

    @cached_property
    def chat_items(self) -> DataFrame:
        return self.read("chat_items")

    @cached_property
    def answer_runs(self) -> DataFrame:
        return self.read("answer_runs")

    @cached_property
    def embeddings(self) -> DataFrame:
        return self.read("embeddings")

    @cached_property
    def passage_vectors(self) -> DataFrame:
        return self.read("passage_vectors")
