"""Retail jobs against their result SQL, on the regular and on the odd (dirty) feeds."""

import os

import pytest
from pyspark.sql import Row

from lustra.operators import retail as ops
from lustra.plans import retail as jobs
from tests.compare import assert_same, duck

PAIRS = [
    (jobs.revenue_by_category, jobs.REVENUE_BY_CATEGORY_SQL),
    (jobs.top_customers, jobs.TOP_CUSTOMERS_SQL),
    (jobs.monthly_revenue, jobs.MONTHLY_REVENUE_SQL),
    (jobs.monthly_revenue_for_year, jobs.MONTHLY_REVENUE_FOR_YEAR_SQL),
    (jobs.reorder_list, jobs.REORDER_LIST_SQL),
    (jobs.revenue_by_channel, jobs.REVENUE_BY_CHANNEL_SQL),
    (jobs.aov_by_tier, jobs.AOV_BY_TIER_SQL),
    (jobs.top_brands, jobs.TOP_BRANDS_SQL),
    (jobs.top_products, jobs.TOP_PRODUCTS_SQL),
    (jobs.top_store_by_aov, jobs.TOP_STORE_BY_AOV_SQL),
    (jobs.spend_by_tier, jobs.SPEND_BY_TIER_SQL),
    (jobs.organic_share, jobs.ORGANIC_SHARE_SQL),
    (jobs.category_by_channel, jobs.CATEGORY_BY_CHANNEL_SQL),
    (jobs.stores_by_reorders, jobs.STORES_BY_REORDERS_SQL),
    (jobs.top_rated_brands, jobs.TOP_RATED_BRANDS_SQL),
    (jobs.basket_size, jobs.BASKET_SIZE_SQL),
    (jobs.revenue_by_state, jobs.REVENUE_BY_STATE_SQL),
    (jobs.revenue_by_store_state, jobs.REVENUE_BY_STORE_STATE_SQL),
    (jobs.order_count, jobs.ORDER_COUNT_SQL),
    (jobs.revenue_reconciliation, jobs.REVENUE_RECONCILIATION_SQL),
    (jobs.stock_cover, jobs.STOCK_COVER_SQL),
    (jobs.line_revenue, jobs.LINE_REVENUE_SQL),
    (jobs.online_orders, jobs.ONLINE_ORDERS_SQL),
    (jobs.in_store_orders, jobs.IN_STORE_ORDERS_SQL),
    (jobs.sales_enriched, jobs.SALES_ENRICHED_SQL),
    (jobs.inventory_enriched, jobs.INVENTORY_ENRICHED_SQL),
    (jobs.stock_value_by_store, jobs.STOCK_VALUE_BY_STORE_SQL),
    (jobs.late_lines_by_store, jobs.LATE_LINES_BY_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_dir, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), duck(folder, sql))


def test_revenue_views_reconcile(spark, sf001):
    rows = {r.view: r for r in jobs.revenue_reconciliation(spark, sf001).collect()}
    assert rows["by_month"].revenue == rows["by_channel"].revenue
    by_cat = sum(r.total_revenue for r in jobs.revenue_by_category(spark, sf001).collect())
    assert abs(by_cat - rows["by_category"].revenue) < 1e-6 * abs(by_cat)


def test_line_revenue_examples(spark):
    lines = spark.createDataFrame([
        Row(order_item_id=11, order_id=1, product_id=1, quantity=3, unit_price=10.0, discount_pct=0.10, loaded_at=None),
        Row(order_item_id=12, order_id=1, product_id=1, quantity=0, unit_price=10.0, discount_pct=0.0, loaded_at=None),
        Row(order_item_id=13, order_id=1, product_id=1, quantity=2, unit_price=None, discount_pct=0.0, loaded_at=None),
        Row(order_item_id=11, order_id=1, product_id=1, quantity=3, unit_price=10.0, discount_pct=0.10, loaded_at=None),
    ], "order_item_id long, order_id long, product_id long, quantity int, unit_price double, discount_pct double, loaded_at timestamp_ntz")
    got = {r.order_item_id: r.revenue for r in ops.line_revenue_table(lines).collect()}
    assert got == {11: 27.0, 12: 0.0, 13: None}


def test_top_n_breaks_ties_by_key(spark):
    lines = spark.createDataFrame(
        [(i * 10 + 1, i, p, 1, 5.0, 0.0, None) for i, p in [(1, 3), (2, 2), (3, 1)]],
        "order_item_id long, order_id long, product_id long, quantity int, unit_price double, discount_pct double, loaded_at timestamp_ntz",
    )
    products = spark.createDataFrame(
        [(p, "Same", "Name", "Cat", "Sub", 5.0, True, 4.0) for p in (1, 2, 3)],
        "product_id long, brand string, product_name string, category string, subcategory string, unit_price double, is_organic boolean, rating double",
    )
    got = [r.product_id for r in ops.top_products(lines, products, n=2).collect()]
    assert got == [1, 2]
