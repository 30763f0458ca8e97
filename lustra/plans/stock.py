"""Jobs that move stock between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.operators import transfers
from lustra.plans.sql_parts import CUR_STOCK
from lustra.session import materialize
from lustra.sources.catalog import publish_table
from lustra.sources.feeds import Feeds

_LINES = f"""
WITH {CUR_STOCK},
o AS (SELECT product_id, store_id, greatest(quantity_on_hand, 0) - greatest(reorder_point, 0) - 1 AS spare
    FROM cur_stock WHERE reorder_point IS NOT NULL),
l AS (SELECT product_id, store_id, spare > 0 AS gives, abs(spare) AS amount,
    SUM(abs(spare)) OVER (PARTITION BY product_id, spare > 0 ORDER BY abs(spare) DESC, store_id) AS stop FROM o WHERE spare <> 0)
"""
TRANSFER_PLAN_SQL = f"""{_LINES}
SELECT g.product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
    CAST(least(g.stop, t.stop) - greatest(g.stop - g.amount, t.stop - t.amount) AS BIGINT) AS units
FROM l g JOIN l t ON g.product_id = t.product_id AND g.gives AND NOT t.gives
    AND g.stop - g.amount < t.stop AND t.stop - t.amount < g.stop
"""
LEFT_TO_ORDER_SQL = f"""{_LINES},
s AS (SELECT product_id, SUM(amount) AS spare FROM l WHERE gives GROUP BY 1)
SELECT store_id, product_id, CAST(stop - greatest(stop - amount, coalesce(spare, 0)) AS BIGINT) AS units
FROM l LEFT JOIN s USING (product_id) WHERE NOT gives AND stop > coalesce(spare, 0)
"""
TO_ORDER = "lustra_stock.to_order"


def transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which store sends how many units of a product to which other store. What no store can spare is
    published as ``lustra_stock.to_order``."""
    lines = materialize(transfers.lined_up(transfers.needs_and_spares(Feeds(spark, folder).stock_levels)), "stock-lines")
    publish_table(spark, transfers.left_to_order(lines), TO_ORDER, "Units to order, as no other store can spare them", {
        "store_id": "Store that needs them", "product_id": "Product", "units": "Units short of one above the reorder point",
    })
    return transfers.transfers(lines)
