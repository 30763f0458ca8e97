"""Streaming retail jobs: category revenue, daily revenue with a late cut-off, order upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.money import EXACT_TYPE, line_revenue
from lustra.functions.text import clean_label
from lustra.operators.current import current_purchases, latest
from lustra.operators.retail import LATE_AFTER_DAYS
from lustra.session import materialize
from lustra.streaming.common import BATCH_FILES, KeyedLog, VersionedTable, feed_stream, run_available


def _unique_lines(lines: DataFrame) -> DataFrame:
    """Each order line once, however late it or a copy of it lands. The ids seen so far are kept in
    the state store, on disk and spread over the shuffle partitions."""
    return lines.dropDuplicates(["order_item_id"])


def category_revenue_stream(
    spark: SparkSession, landing: str, products: DataFrame, state: str, max_files_per_trigger: int | None = BATCH_FILES,
) -> DataFrame:
    """Keep revenue per category current as order lines land, each line counted once.

    The lines stream is deduplicated, joined to the static catalog, and aggregated in the state
    store; every micro-batch publishes the complete (small) per-category table as a new version.
    """
    lines = _unique_lines(feed_stream(spark, landing, "purchase_lines", max_files_per_trigger))
    per_category = (
        lines.select("product_id", line_revenue().alias("rev"))
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("rev").alias("rev"))
    )
    out = VersionedTable(spark, f"{state}/category_revenue")

    def publish(batch: DataFrame, batch_id: int) -> None:
        out.publish(batch.select("category", F.col("rev").cast("double").alias("total_revenue")), batch_id)

    run_available(per_category, f"{state}/_checkpoints/category_revenue", publish, output_mode="complete")
    return out.read()


def daily_revenue_late_cutoff(
    spark: SparkSession, landing: str, purchases: DataFrame, state: str, max_files_per_trigger: int | None = BATCH_FILES,
) -> DataFrame:
    """Daily line revenue by order date; a line counts only if it landed before the start of
    ``order_date + 4 days``, and later lines are counted as late instead of added.

    Whether a line is late depends only on the line and its order, so the result does not
    depend on batch boundaries. The per-day aggregate lives in the state store (one row per day);
    a day's revenue and counted lines are final once the stream's load times pass its cut-off.
    """
    orders = current_purchases(purchases).select("order_id", "order_date")
    lines = _unique_lines(feed_stream(spark, landing, "purchase_lines", max_files_per_trigger))
    cutoff = F.date_add("order_date", LATE_AFTER_DAYS).cast("timestamp_ntz")
    dated = lines.join(orders, "order_id").withColumn("_counted", F.col("loaded_at") < cutoff)
    daily = dated.groupBy("order_date").agg(
        F.sum(F.when(F.col("_counted"), line_revenue())).alias("rev"),
        F.count_if(F.col("_counted")).alias("counted_lines"),
        F.count_if(~F.col("_counted")).alias("late_lines"),
    )
    out = VersionedTable(spark, f"{state}/daily_revenue")

    def publish(batch: DataFrame, batch_id: int) -> None:
        out.publish(
            batch.select("order_date", F.col("rev").cast("double").alias("revenue"), "counted_lines", "late_lines"),
            batch_id,
        )

    run_available(daily, f"{state}/_checkpoints/daily_revenue", publish, output_mode="complete")
    return out.read()


PURCHASE_COLUMNS = ["order_id", "customer_id", "channel", "store_id", "order_date", "payment_method",
                    "total_amount", "discount_amount", "loaded_at"]


def purchase_upsert_stream(
    spark: SparkSession, landing: str, state: str, max_files_per_trigger: int | None = BATCH_FILES,
    compact_every: int = 8,
) -> DataFrame:
    """Apply the order-header feed as upserts to a table keyed by ``order_id``.

    Each micro-batch is reduced to its newest row per order and appended as a delta of the keyed
    table; the table's view keeps the row with the latest ``loaded_at`` per order, so a version
    older than the stored one never replaces it, and a replayed batch after a restart changes
    nothing.
    """
    stream = feed_stream(spark, landing, "purchases", max_files_per_trigger)
    out = KeyedLog(spark, f"{state}/orders", key=["order_id"], order=["loaded_at"], compact_every=compact_every)

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = latest(batch, ["order_id"], "loaded_at").withColumn("channel", clean_label("channel"))
        out.append(newest.select(*PURCHASE_COLUMNS), batch_id)

    run_available(stream, f"{state}/_checkpoints/orders", merge, output_mode="append")
    return out.read()


GROUP = ["order_month", "payment_method", "loyalty_tier"]


def _changed_orders_and_members(headers: DataFrame, lines: DataFrame, members: DataFrame) -> DataFrame:
    """The three feeds as one stream of changed keys, each with its newest state: an order's header and
    lines, or a member's tier. The state store holds them, so a batch costs what it changes."""
    header = F.struct("loaded_at", "customer_id", F.trunc("order_date", "month").alias("order_month"), "payment_method")
    feeds = [
        headers.select("order_id", F.lit(None).cast("long").alias("member_id"), header.alias("header")),
        lines.select("order_id", F.struct("order_item_id", line_revenue().cast(EXACT_TYPE).alias("rev")).alias("line")),
        members.select(F.col("customer_id").alias("member_id"), F.struct("updated_at", "loyalty_tier").alias("member")),
    ]
    rows = feeds[0].unionByName(feeds[1], allowMissingColumns=True).unionByName(feeds[2], allowMissingColumns=True)
    return rows.groupBy("order_id", "member_id").agg(
        F.max("header").alias("header"), F.collect_set("line").alias("lines"), F.max("member").alias("member"))


def live_revenue(
    spark: SparkSession, purchases: str, purchase_lines: str, shoppers: str, state: str,
    max_files_per_trigger: int | None = BATCH_FILES,
) -> DataFrame:
    """Orders and revenue by month, payment method and loyalty tier, kept right while headers, lines and
    members land in any order and are corrected.

    ``booked`` remembers what every order counts for. A micro-batch takes the old amounts of the orders
    it touches out of their groups and puts the new ones in; a member's new tier moves all their orders.
    The batch is done once ``booked`` has it. Until then a repeat starts from the totals before it.
    """
    changed = _changed_orders_and_members(
        feed_stream(spark, purchases, "purchases", max_files_per_trigger),
        feed_stream(spark, purchase_lines, "purchase_lines", max_files_per_trigger),
        feed_stream(spark, shoppers, "shoppers", max_files_per_trigger),
    )
    booked = KeyedLog(spark, f"{state}/booked", key=["order_id"], order=[])
    tiers = KeyedLog(spark, f"{state}/tiers", key=["customer_id"], order=[])
    totals = VersionedTable(spark, f"{state}/live_revenue")

    def move(batch: DataFrame, batch_id: int) -> None:
        if booked.covers(batch_id):
            return
        batch = materialize(batch, "live-revenue")
        members = batch.filter("member IS NOT NULL").select(F.col("member_id").alias("customer_id"), "member.loyalty_tier")
        tiers.append(members, batch_id)
        revenue = F.aggregate("lines", F.lit(0).cast(EXACT_TYPE), lambda sum, x: (sum + F.coalesce(x["rev"], F.lit(0))).cast(EXACT_TYPE))
        orders = batch.filter("header IS NOT NULL AND size(lines) > 0").select(
            "order_id", "header.customer_id", "header.order_month", "header.payment_method", revenue.alias("revenue"))

        touched = orders.select("order_id")
        # An order may have changed hands, so those that a member ever had are looked up by order next.
        theirs = booked.read((members, ["customer_id"]))
        if theirs is not None:
            touched = touched.union(theirs.select("order_id"))
        old = booked.read((touched, ["order_id"]))
        if old is not None:
            old = materialize(old, "live-revenue")
            orders = orders.unionByName(old.join(orders, "order_id", "left_anti").select(*orders.columns))
        new = materialize(orders.join(tiers.read((orders, ["customer_id"])), "customer_id", "left"), "live-revenue")

        changes = new.select(*GROUP, F.lit(1).alias("orders"), "revenue")
        if old is not None:
            changes = changes.unionByName(old.select(*GROUP, F.lit(-1).alias("orders"), (-F.col("revenue")).alias("revenue")))
        before = totals.read(before=batch_id)
        if before is not None:
            changes = changes.unionByName(before)
        after = changes.groupBy(*GROUP).agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(EXACT_TYPE).alias("revenue"))
        totals.publish(after.filter("orders > 0"), batch_id)
        booked.append(new, batch_id)

    run_available(changed, f"{state}/_checkpoints/live_revenue", move, output_mode="update")
    return totals.read().withColumn("revenue", F.col("revenue").cast("double"))
