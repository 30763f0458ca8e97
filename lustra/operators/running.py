"""Values carried from row to row, for keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_seen(df: DataFrame, keys: list[str], order: str, values: list[str], span: int) -> DataFrame:
    """``df`` with each column of ``values`` filled from the nearest row of its key, at or before its
    own ``order``, that has one.

    A key is scanned in blocks of ``span`` units of ``order``, one task each; a block takes over what
    the blocks before it saw last, so that no task has to hold or sort a whole key.
    """
    blocks = df.withColumn("_block", F.floor(F.col(order) / span))
    own = blocks.groupBy(*keys, "_block").agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = own.select(*keys, "_block", *[F.last(v, ignorenulls=True).over(before).alias(f"_carried_{v}") for v in values])
    until = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    seen = blocks.withColumns({v: F.last(v, ignorenulls=True).over(until) for v in values}).join(carried, [*keys, "_block"])
    return seen.withColumns({v: F.coalesce(v, f"_carried_{v}") for v in values}).select(*df.columns)
