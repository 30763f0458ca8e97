"""Generators against result SQL, partition independence and distribution shares."""


import pytest
from pyspark.sql import functions as F

from lustra.operators import generate as gen
from lustra.plans import generate as jobs
from lustra.sources.catalog import table_comments
from tests.compare import assert_same, duck

PAIRS = [
    (jobs.gen_customers, jobs.GEN_CUSTOMERS_SQL),
    (jobs.gen_products, jobs.GEN_PRODUCTS_SQL),
    (jobs.gen_stores, jobs.GEN_STORES_SQL),
    (jobs.gen_orders, jobs.GEN_ORDERS_SQL),
    (jobs.gen_order_items, jobs.GEN_ORDER_ITEMS_SQL),
    (jobs.gen_inventory, jobs.GEN_INVENTORY_SQL),
    (jobs.retail_data_build, jobs.RETAIL_DATA_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_result_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def test_same_rows_under_any_partitioning(spark):
    ids = spark.range(1, 3001).withColumnRenamed("id", "customer_id")
    a = gen.gen_customers(ids.repartition(1)).collect()
    b = gen.gen_customers(ids.repartition(13)).collect()
    assert sorted(a) == sorted(b)


def test_shares_and_ranges(spark):
    ids = spark.range(1, 20001).withColumnRenamed("id", "customer_id")
    tiers = {r.loyalty_tier: r["count"] / 20000 for r in gen.gen_customers(ids).groupBy("loyalty_tier").count().collect()}
    for label, share in gen.TIERS:
        assert abs(tiers[label] - share) < 0.03
    prods = gen.gen_products(spark.range(1, 1001).withColumnRenamed("id", "product_id"))
    bounds = {t[2]: (t[3], t[4]) for t in gen.TAXONOMY}
    for r in prods.collect():
        lo, hi = bounds[r.product_name]
        assert lo <= r.unit_price <= hi
    stats = prods.agg(F.avg(F.col("is_organic").cast("double")).alias("o"), F.avg("rating").alias("r")).collect()[0]
    assert abs(stats.o - 0.25) < 0.04 and abs(stats.r - 3.75) < 0.1


def test_inventory_with_stock_basis_never_flags(spark):
    stores = spark.createDataFrame([(1, "Flagship"), (2, "Express")], "store_id long, store_type string")
    products = spark.range(1, 301).withColumnRenamed("id", "product_id")
    inv = gen.gen_inventory(stores, products, reorder_basis="stock")
    assert inv.filter("needs_reorder").count() == 0
    assert inv.select("store_id", "product_id").distinct().count() == inv.count()


def test_retail_build_laws(spark, sf001, tmp_path):
    from lustra.sources.feeds import Feeds

    f = Feeds(spark, sf001)
    counts = {r.table_name: r.row_count for r in jobs.build_retail_data(
        spark, f.shoppers.select("customer_id"), f.products.select("product_id"), f.stores.select("store_id"),
        f.purchases.select("order_id"), namespace="lustra_build_test", root=str(tmp_path)).collect()}
    t = {n: spark.table(f"lustra_build_test.{n}") for n in counts}
    assert abs(counts["order_items"] / (3.5 * counts["orders"]) - 1) < 0.02
    shares = {fm.name: fm.carried for fm in gen.FORMATS}
    expected = sum(shares[r.store_type] for r in t["stores"].collect()) * counts["products"]
    assert abs(counts["inventory"] / expected - 1) < 0.03
    assert t["orders"].join(t["customers"], "customer_id", "left_anti").count() == 0
    assert t["orders"].filter("store_id IS NOT NULL").join(t["stores"], "store_id", "left_anti").count() == 0
    assert t["order_items"].join(t["orders"], "order_id", "left_anti").count() == 0
    assert t["order_items"].join(t["products"], "product_id", "left_anti").count() == 0
    assert t["inventory"].join(t["stores"], "store_id", "left_anti").count() == 0
    assert (t["orders"].filter("channel = 'online'").filter("store_id IS NOT NULL").count() == 0)
    for name, df in t.items():
        comment, columns = table_comments(spark, f"lustra_build_test.{name}")
        assert comment and set(columns) == set(df.columns), name
        assert spark.table(f"lustra_build_test.profile_{name}").count() > 0
