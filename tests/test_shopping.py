"""Membership history, products bought together and the holiday forecast."""

import os

import pytest
from pyspark.sql import functions as F

from lustra.operators import shopping
from lustra.plans import shopping as jobs
from lustra.sources.feeds import Feeds
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.shopper_history, jobs.SHOPPER_HISTORY_SQL), (jobs.bought_together, jobs.BOUGHT_TOGETHER_SQL),
], ids=["shopper_history", "bought_together"])
def test_matches_result_sql(spark, data_dir, sf001, odd_dir, job, sql, scale):
    folder = odd_dir if scale == "odd" else sf001
    assert_same(job(spark, folder), duck(folder, sql))


def test_every_order_of_a_member_counts_once(spark, sf001):
    f = Feeds(spark, sf001)
    members = f.shoppers.select("customer_id").distinct()
    orders = f.purchases.select("order_id", "customer_id").distinct().join(members, "customer_id", "left_semi").count()
    history = shopping.shopper_history(f.shoppers, f.purchases, f.purchase_lines)
    assert history.agg(F.sum("orders")).first()[0] == orders


def test_forecast_beats_repeating_old_months(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    f = Feeds(spark, folder)
    units = {(r.product_id, str(r.month)): r.units for r in shopping.monthly_units(f.purchase_lines, f.purchases).collect()}
    category = {r.product_id: r.category for r in f.products.collect()}
    rows = jobs.demand_forecast(spark, folder).collect()
    assert len(rows) == 2 * len(category) and all(r.forecast_units >= 0 for r in rows)
    ours = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    last_year = sum(abs(units.get((r.product_id, str(r.month).replace("2024", "2023")), 0) - r.actual_units) for r in rows)
    assert ours < last_year
    ours_by, october_by = {}, {}
    for r in rows:
        key = (category[r.product_id], r.month)
        ours_by[key] = ours_by.get(key, 0) + r.forecast_units - r.actual_units
        october_by[key] = october_by.get(key, 0) + units.get((r.product_id, "2024-10-01"), 0) - r.actual_units
    assert sum(map(abs, ours_by.values())) <= 0.75 * sum(map(abs, october_by.values()))


def test_forecast_ignores_the_months_it_predicts(spark):
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    sold = [(p, f"{y}-{m:02d}-01", 10 * p) for p in (1, 2) for y in (2023, 2024) for m in range(1, 13)]

    def forecast(rows):
        units = spark.createDataFrame(rows, "product_id long, month string, units long").withColumn("month", F.col("month").cast("date"))
        return sorted(map(tuple, shopping.demand_model(units, products, jobs.HOLIDAY_MONTHS).collect()))

    before = forecast(sold)
    assert [round(r[2], 6) for r in before] == [10, 10, 20, 20, 0, 0]
    assert before == forecast([r if r[1] < "2024-11" else (*r[:2], 999) for r in sold])
