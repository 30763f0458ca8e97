"""Figures of any run of months from one stored summary per month.

A summary holds sketches of the month's buyers and order values. Sketches of several months merge
into that of the whole period, which sums and counts of distinct buyers by month can't do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lustra.functions.money import line_revenue
from lustra.operators.current import current_lines, current_purchases

#: 2^14 registers: a standard error of 0.8% of the buyers.
BUYER_BITS = 14
#: A rank error below half a percent of the orders.
VALUE_ITEMS = 1000


def monthly_summaries(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month with orders that have lines: their number and the sketches ``buyers`` and ``order_values``.

    Both sketches are built from partial ones of every task, so that a busy month is spread.
    """
    values = current_lines(lines).groupBy("order_id").agg(F.coalesce(F.sum(line_revenue()), F.lit(0)).cast("double").alias("value"))
    orders = current_purchases(purchases).join(values, "order_id").select(
        F.trunc("order_date", "month").alias("month"), "customer_id", "value")
    return orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_agg("customer_id", F.lit(BUYER_BITS)).alias("buyers"),
        F.kll_sketch_agg_double("value", F.lit(VALUE_ITEMS)).alias("order_values"),
    )


def periods(summaries: DataFrame) -> DataFrame:
    """Orders, buyers and usual order values of every run of months, from the summaries alone.

    Each first month takes in the months after it one by one, so a period costs one merge.
    """
    # One row a month, so a window over all of them is small.
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    longer = summaries.withColumn("_firsts", F.collect_list("month").over(until)).withColumn("from_month", F.explode("_firsts"))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return longer.select(
        "from_month", F.col("month").alias("to_month"), F.sum("orders").over(so_far).alias("orders"),
        F.hll_union_agg("buyers").over(so_far).alias("_buyers"), F.kll_merge_agg_double("order_values").over(so_far).alias("_values"),
    ).select(
        "from_month", "to_month", "orders", F.hll_sketch_estimate("_buyers").alias("buyers"),
        F.kll_sketch_get_quantile_double("_values", F.lit(0.5)).alias("median_value"),
        F.kll_sketch_get_quantile_double("_values", F.lit(0.9)).alias("p90_value"),
    )
