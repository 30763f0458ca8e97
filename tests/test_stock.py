"""Stock transfers between stores, and what is left to order."""

import pytest

from lustra.operators import transfers
from lustra.plans import stock
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, sf001, odd_dir, scale):
    folder = odd_dir if scale == "odd" else sf001
    assert_same(stock.transfer_plan(spark, folder), duck(folder, stock.TRANSFER_PLAN_SQL))
    assert_same(spark.table(stock.TO_ORDER), duck(folder, stock.LEFT_TO_ORDER_SQL))


def test_units_move_in_order_across_blocks(spark):
    schema = "product_id long, store_id long, gives boolean, amount long"
    amounts = spark.createDataFrame(
        [(1, 1, True, 5), (1, 2, True, 5), (1, 3, False, 7), (1, 4, False, 2), (1, 5, False, 9), (2, 1, False, 3), (3, 1, True, 4)], schema)
    lines = transfers.lined_up(amounts)
    for span in (1, 3, 1000):
        moved = sorted(map(tuple, transfers.transfers(lines, span).collect()))
        assert moved == [(1, 1, 5, 5), (1, 2, 3, 1), (1, 2, 5, 4)]
    assert sorted(map(tuple, transfers.left_to_order(lines).collect())) == [(1, 2, 3), (3, 1, 6), (4, 1, 2)]


def test_no_stock_moves_nothing(spark):
    empty = spark.createDataFrame([], "product_id long, store_id long, gives boolean, amount long")
    assert transfers.transfers(transfers.lined_up(empty)).count() == 0
