"""Learned routing, ad-hoc metrics and the question-answering batch."""

import datetime

import pytest
from pyspark.sql import functions as F

from lustra.operators import metrics, routing
from lustra.operators import questions as qs
from lustra.operators import retail as ops
from lustra.plans import answers
from lustra.sources.feeds import SCHEMAS, Feeds


def test_router_agreement_and_consistency(spark, sf001):
    runs = Feeds(spark, sf001).answer_runs
    predictions, agreement = routing.route_classifier(runs)
    assert agreement >= 0.85
    rows = predictions.join(runs.dropDuplicates(["run_id"]).select("run_id", "query"), "run_id").collect()
    assert len(rows) == runs.select("run_id").distinct().count()
    by_query = {}
    for r in rows:
        assert r.predicted_route in routing.ROUTES
        assert r.holdout == (r.run_id % 5 == 0)
        by_query.setdefault(r.query, set()).add(r.predicted_route)
    assert all(len(v) == 1 for v in by_query.values())


def test_metric_query_matches_direct_aggregate(spark, sf001):
    f = Feeds(spark, sf001)
    view = ops.sales_enriched(f.purchase_lines, f.purchases, f.products, f.shoppers, f.stores)
    got = metrics.metric_query(view, metrics.MetricRequest(measures=["sales"], by=["category"])).collect()
    want = {r.category: r.total_revenue for r in ops.revenue_by_category(
        f.purchase_lines.join(f.purchases.select("order_id").distinct(), "order_id", "left_semi"), f.products).collect()}
    assert {r.category: r.revenue for r in got} == pytest.approx(want)
    online = metrics.metric_query(view, metrics.MetricRequest(measures=["order count"], filters={"channel": "online"}))
    assert online.collect()[0].orders == view.filter(F.col("channel") == "online").select("order_id").distinct().count()
    with pytest.raises(ValueError):
        metrics.metric_query(view, metrics.MetricRequest(measures=["happiness"]))


def test_question_answering_batch_answers_every_question(spark, sf001):
    out = answers.question_answering_batch(spark, sf001)
    rows = out.collect()
    questions = Feeds(spark, sf001).answer_runs.filter("query IS NOT NULL").select("query").distinct().count()
    assert len(rows) == questions == len({r.query for r in rows})
    assert all(r.answer for r in rows)
    assert all(r.source_file for r in rows if r.route in ("documents", "both"))


def test_answers_agree_with_the_reports(spark, sf001):
    from lustra.plans import retail as reports

    f = Feeds(spark, sf001)
    lines, purchases = f.purchase_lines, f.purchases
    answer = {r.query: r.answer for r in answers.question_answering_batch(spark, sf001).collect()}

    def in_order(question, names):
        places = [answer[question].find(n) for n in names]
        assert names and -1 not in places and places == sorted(places), (question, names, answer[question])

    in_order("What are the top 3 products by revenue?",
             [f"{r.product_name} by {r.brand}: ${r.total_revenue:,.2f}" for r in ops.top_products(lines, f.products, n=3).collect()])
    in_order("Show monthly revenue for 2023.",
             [f"{r.order_month:%Y-%m}: ${r.monthly_revenue:,.2f}" for r in ops.monthly_revenue_for_year(lines, purchases, 2023).collect()])
    in_order("What is total revenue by category?",
             [f"{r.category}: ${r.total_revenue:,.2f}" for r in reports.revenue_by_category(spark, sf001).collect()])
    in_order("Which states bring in the most revenue?",
             [f"{r.state}: ${r.revenue:,.2f}" for r in reports.revenue_by_state(spark, sf001).take(5)])
    in_order("Which store has the highest average order value?",
             [f"{r.store_name}: ${r.avg_order_value:,.2f}" for r in reports.top_store_by_aov(spark, sf001).collect()])
    in_order("Which stores need the most reorders?",
             [f"{r.store_name}: {r.reorder_count:,}" for r in reports.stores_by_reorders(spark, sf001).take(5)])
    in_order("What share of sales is organic?", [f"{reports.organic_share(spark, sf001).first().organic_pct:.2f}%"])
    in_order("Who are our top 5 customers by lifetime spend?",
             [f"${r.lifetime_spend:,.2f}" for r in reports.top_customers(spark, sf001).take(5)])
    in_order("How many orders are there?", [f"orders: {ops.order_count(purchases).first()[0]:,}"])
    online = ops.online_orders(purchases).filter(F.year("order_date") == 2023).count()
    in_order("How many orders were placed online in 2023?", [f"orders: {online:,}"])
    sold = ops.sales_enriched(lines, purchases, f.products, f.shoppers, f.stores)
    by_units = sold.groupBy("brand").agg(F.sum("quantity").alias("units")).orderBy(F.desc("units"), "brand").take(1)
    assert by_units[0].brand in answer["Which brands sold the most units?"].split(";")[0]
    in_store = sold.filter("category = 'Skincare' AND channel = 'in-store'").groupBy("product_id", "product_name").agg(
        F.sum("revenue").alias("r")).orderBy(F.desc("r"), "product_id").take(5)
    in_order("Which skincare products sell best in stores?", [f"{r.product_name} by" for r in in_store])


def test_questions_name_subject_filters_and_count(spark):
    from lustra.operators.questions import read_question

    asked = {  # made-up wordings
        "What are the top 10 best-selling products by revenue?": ("products", "", "", "", 10),
        "Which bath & body products sell best online in 2024?": ("products", "bath body", "online", "2024", 5),
        "Which store has the highest average order value?": ("store_order_value", "", "", "", 1),
        "Which product categories are most popular with online vs. in-store customers?": ("channel_categories", "", "", "", None),
        "How much do Gold members spend?": ("tier_spend", "gold", "", "", None),
        "Which brands have the highest average customer rating?": ("brand_ratings", "", "", "", 5),
        "What is the average basket size by channel and loyalty tier?": ("basket_by_tier", "", "", "", None),
        "Who won the game?": (None, "", "", "", 5),
    }
    df = spark.createDataFrame([(q,) for q in asked], "query string").select("query", read_question("query").alias("a"))
    assert {r.query: tuple(r.a) for r in df.collect()} == asked


def test_metric_query_over_the_stock_view(spark, sf001):
    f = Feeds(spark, sf001)
    view = ops.inventory_enriched(f.stock_levels, f.stores, f.products)
    req = metrics.MetricRequest(measures=["reorders", "stock level"], by=["store_type"], view="stock")
    got = {r.store_type: (r.reorder_count, r.stock) for r in metrics.metric_query(view, req).collect()}
    want = {r.store_type: (r.n, r.s) for r in view.groupBy("store_type").agg(
        F.count_if(F.coalesce(F.col("needs_reorder"), F.lit(False))).alias("n"),
        F.sum("quantity_on_hand").alias("s")).collect()}
    assert got == want
    top = metrics.metric_query(view, metrics.MetricRequest(measures=["skus"], by=["store_id"], top=3, view="stock"))
    assert top.count() == 3


def test_range_filters_include_the_low_end_only(spark):
    view = spark.createDataFrame([(i, 1.0) for i in range(1, 6)], "quantity long, revenue double")
    request = metrics.MetricRequest(["lines"], filters={"quantity": (1, 4)})
    assert metrics.metric_query(view, request).first().lines == 3
    assert metrics.metric_query(view, metrics.MetricRequest(["lines"], filters={"quantity": [1, 4]})).first().lines == 2


def test_column_synonyms():
    assert [metrics.column(c) for c in ("Order total", "store size", "category")] == ["total_amount", "square_footage", "category"]

def test_every_synonym_works_in_a_request(spark, sf001):
    f = Feeds(spark, sf001)
    sales = metrics.sales_view(f.purchase_lines, f.purchases, f.products, f.shoppers, f.stores).cache()
    stock = metrics.stock_view(f.stock_levels, f.stores, f.products).cache()
    for name in metrics.SYNONYMS:
        view = "stock" if metrics.resolve(name) in metrics.STOCK_MEASURES else "sales"
        request = metrics.MetricRequest([name], ["store size"], {"store size": (1, 10**9)}, view=view)
        assert metrics.metric_query(stock if view == "stock" else sales, request).count() > 1
    for name, column in metrics.COLUMN_SYNONYMS.items():
        view = "sales" if column in sales.columns else "stock"
        request = metrics.MetricRequest(["lines" if view == "sales" else "skus"], [name], {name: (0, 10**9)}, view=view)
        assert metrics.metric_query(stock if view == "stock" else sales, request).count() > 1


def test_an_order_total_counts_once_per_order(spark):
    view = spark.createDataFrame(
        [(1, "a", 10.0, 1.0), (1, "a", 10.0, 2.0), (1, "b", 10.0, 3.0), (2, "a", 10.0, 4.0), (3, None, None, 5.0)],
        "order_id long, category string, total_amount double, revenue double")
    request = metrics.MetricRequest(["order total", "revenue", "average order total"], ["category"])
    assert sorted(map(tuple, metrics.metric_query(view, request).collect()), key=repr) == [
        ("a", 20.0, 7.0, 10.0), ("b", 10.0, 3.0, 10.0), (None, None, 5.0, None)]
    assert tuple(metrics.metric_query(view, metrics.MetricRequest(["order total", "lines"])).first()) == (20.0, 5)
    by_total = metrics.MetricRequest(["order total"], ["order total"])
    assert sorted(map(tuple, metrics.metric_query(view, by_total).collect()), key=repr) == [(10.0, 20.0), (None, None)]


def test_requests_are_answered_from_sales_and_stock(spark, sf001):
    rows = answers.metric_query(spark, sf001).collect()
    assert {r.request for r in rows} == set(answers.REQUESTS)
    stock = sum(r.value for r in rows if r.measure == "stock level")
    f = Feeds(spark, sf001)
    assert stock == ops.inventory_enriched(f.stock_levels, f.stores, f.products).agg(F.sum("quantity_on_hand")).first()[0]


def test_sold_lines_are_shuffled_once_and_copies_count_once(spark):
    at = datetime.datetime(2024, 5, 1)
    lines = spark.createDataFrame([(1, 7, 3, 2, 5.0, 0.0, at)] * 3 + [(2, 7, 4, 1, 1.0, 0.5, at), (3, 8, 4, 1, 1.0, 0.0, at)], SCHEMAS["purchase_lines"])
    orders = spark.createDataFrame([(7, 1, " Online", None, at.date(), "card", 11.0, 0.0, at)], SCHEMAS["purchases"])
    sold = qs.sold_lines_with_orders(lines, orders)
    assert sorted((r.order_id, r.quantity, float(r.rev), r.channel) for r in sold.collect()) == [
        (7, 1, 0.5, "online"), (7, 2, 10.0, "online"), (8, 1, 1.0, None)]
    assert "hashpartitioning(order_item_id" not in sold._jdf.queryExecution().toString()
