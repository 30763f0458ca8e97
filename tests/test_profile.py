"""Profiles, quality checks, row counts and table helpers against result SQL."""

import os

import pytest
from lustra.plans import dictionary
from lustra.plans import profile as jobs
from lustra.sources import catalog
from lustra.sources.feeds import SCHEMAS
from tests.compare import assert_same, duck

PAIRS = [
    (jobs.profile_customers, jobs.PROFILE_CUSTOMERS_SQL),
    (jobs.profile_products, jobs.PROFILE_PRODUCTS_SQL),
    (jobs.profile_stores, jobs.PROFILE_STORES_SQL),
    (jobs.profile_orders, jobs.PROFILE_ORDERS_SQL),
    (jobs.profile_order_items, jobs.PROFILE_ORDER_ITEMS_SQL),
    (jobs.profile_inventory, jobs.PROFILE_INVENTORY_SQL),
    (jobs.profile_totals, jobs.PROFILE_TOTALS_SQL),
    (jobs.feed_quality_report, jobs.FEED_QUALITY_REPORT_SQL),
    (jobs.key_check, jobs.KEY_CHECK_SQL),
    (jobs.table_row_counts, jobs.TABLE_ROW_COUNTS_SQL),
    (jobs.sql_function, jobs.SQL_FUNCTION_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_dir, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), duck(folder, sql))


def test_table_scan_preview_and_full(spark, sf001):
    preview = jobs.table_scan(spark, sf001)
    assert preview.columns == ["order_id", "channel", "order_date"]
    assert preview.count() == 20
    full = catalog.table_scan(spark.read.parquet(os.path.join(sf001, "purchases.parquet")), ["channel"])
    assert full.count() == spark.read.parquet(os.path.join(sf001, "purchases.parquet")).count()


def test_sql_function_callable_by_name(spark, sf001):
    jobs.sql_function(spark, sf001)
    assert spark.sql("SELECT add_amounts(1.5, 2.0) AS s, add_amounts(NULL, 1.0) AS n").collect()[0] == (3.5, None)


def test_publish_replaces_and_keeps_comments(spark, sf001, tmp_path):
    products = spark.read.parquet(os.path.join(sf001, "products.parquet"))
    comments = {c: f"the {c}" for c in products.columns}
    catalog.publish_table(spark, products.limit(5), "shop_test.catalog", "first", comments, root=str(tmp_path))
    back = catalog.publish_table(spark, products, "shop_test.catalog", "the catalog", comments, root=str(tmp_path))
    assert back.count() == products.count()
    assert back.schema.simpleString() == products.schema.simpleString()
    desc, cols = catalog.table_comments(spark, "shop_test.catalog")
    assert desc == "the catalog" and cols == comments
    assert sorted(back.collect()) == sorted(products.collect())


def test_more_rows_are_counted_in_more_parts(spark, monkeypatch):
    rows = [(i, f"brand {i % 7}" if i % 5 else None, "cream", "skin", "face", i % 3 / 2, None, 4.0) for i in range(50)] * 2
    products = spark.createDataFrame(rows, SCHEMAS["products"])
    whole = dictionary.column_profile(products, "products").orderBy("column_name").collect()
    monkeypatch.setattr(dictionary, "VALUES_PER_TASK", 80)
    parted = dictionary.column_profile(products, "products")
    assert parted.orderBy("column_name").collect() == whole
    assert ", 11)" in parted._jdf.queryExecution().toString()
    brand = next(r for r in whole if r.column_name == "brand")
    assert (brand.row_count, brand.null_count, brand.distinct_count) == (100, 20, 7) and len(brand.top_values) == 5
