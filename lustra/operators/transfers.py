"""Transfers of stock between stores, planned for every product at once.

Per product, the units that stores need are laid out on a line, and so are the units that others can
spare. Where the two lines overlap, units move. The overlaps are found by walking over the starts
of both, so the work grows with the number of stores and not with the pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lustra.operators.current import current_stock
from lustra.operators.running import last_seen

UNITS_PER_BLOCK = 100_000


def needs_and_spares(stock: DataFrame) -> DataFrame:
    """Per store and product that is not balanced: ``gives`` and the ``amount`` it needs or can spare.

    A store should hold one unit more than its reorder point. Pairs without a reorder point are left
    out; negative figures count as 0.
    """
    hand, point = (F.greatest(F.col(c).cast("bigint"), F.lit(0)) for c in ("quantity_on_hand", "reorder_point"))
    over = hand - point - 1
    return (
        current_stock(stock).filter(F.col("reorder_point").isNotNull())
        .select("product_id", "store_id", (over > 0).alias("gives"), F.abs(over).alias("amount")).filter("amount > 0")
    )


def lined_up(amounts: DataFrame) -> DataFrame:
    """``amounts`` with the ``start`` and ``end`` of each store's units on the line of its product and
    side: largest amount first, ties by store.

    Stores with equal amounts take equal stretches, so only their number is summed over the line.
    """
    side = ["product_id", "gives"]
    larger = Window.partitionBy(*side).orderBy(F.desc("amount")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = amounts.groupBy(*side, "amount").agg((F.count(F.lit(1)) * F.col("amount")).alias("_sum")).select(
        *side, "amount", F.coalesce(F.sum("_sum").over(larger), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*side, "amount").orderBy("store_id")) - 1
    return (
        amounts.withColumn("_place", place).join(sizes, [*side, "amount"])
        .withColumn("start", F.col("_before") + F.col("_place") * F.col("amount"))
        .withColumn("end", F.col("start") + F.col("amount"))
        .select("product_id", "gives", "store_id", "start", "end")
    )


def transfers(lines: DataFrame, span: int = UNITS_PER_BLOCK) -> DataFrame:
    """Units that move between two stores, from the result of ``lined_up``."""
    stretch = F.struct("store_id", "end")
    starts = lines.groupBy("product_id", "start").agg(
        F.max(F.when(F.col("gives"), stretch)).alias("giver"), F.max(F.when(~F.col("gives"), stretch)).alias("taker"))
    both = last_seen(starts, ["product_id"], "start", ["giver", "taker"], span)
    return both.select(
        "product_id", F.col("giver.store_id").alias("from_store_id"), F.col("taker.store_id").alias("to_store_id"),
        (F.least("giver.end", "taker.end") - F.col("start")).alias("units"),
    ).filter("from_store_id IS NOT NULL AND to_store_id IS NOT NULL AND units > 0")


def left_to_order(lines: DataFrame) -> DataFrame:
    """Per store and product: the needed units that no other store can spare."""
    spare = lines.filter("gives").groupBy("product_id").agg(F.max("end").alias("_spare"))
    units = F.col("end") - F.greatest("start", F.coalesce("_spare", F.lit(0)))
    return lines.filter("NOT gives").join(spare, "product_id", "left").select(
        "store_id", "product_id", units.alias("units")).filter("units > 0")
