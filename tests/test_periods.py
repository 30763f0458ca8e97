"""Figures of periods from monthly summaries, against exact ones."""

import bisect
import os

import pytest

from lustra.operators import periods
from lustra.plans import shopping as jobs
from lustra.plans.sql_parts import SALES
from lustra.sources.feeds import SCHEMAS
from tests.compare import duck

ORDERS_SQL = f"""
WITH {SALES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id, coalesce(CAST(SUM(rev) AS DOUBLE), 0) AS value
FROM cur_purchases JOIN rev_lines USING (order_id) GROUP BY order_id, order_date, customer_id
"""


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_every_period_is_close_to_the_truth(spark, data_dir, odd_dir, scale):
    folder = odd_dir if scale == "odd" else os.path.join(data_dir, scale)
    rows = duck(folder, ORDERS_SQL).rows
    months = sorted({r[0] for r in rows})
    got = {(r.from_month, r.to_month): r for r in jobs.buyers_by_period(spark, folder).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), r in got.items():
        inside = [x for x in rows if first <= x[0] <= last]
        buyers = len({x[1] for x in inside if x[1] is not None})
        values = sorted(x[2] for x in inside)
        assert r.orders == len(inside) and abs(r.buyers - buyers) <= 0.05 * buyers
        for value, share in ((r.median_value, 0.5), (r.p90_value, 0.9)):
            assert bisect.bisect_left(values, value - 1e-9) <= (share + 0.02) * len(values)
            assert bisect.bisect_right(values, value + 1e-9) >= (share - 0.02) * len(values)


def test_no_orders_give_no_periods(spark):
    purchases, lines = (spark.createDataFrame([], SCHEMAS[name]) for name in ("purchases", "purchase_lines"))
    assert periods.periods(periods.monthly_summaries(purchases, lines)).count() == 0
