"""Data questions answered from figures: what a question asks for, and the figures by subject.

A question is read into a subject (top products, monthly revenue, ...), optional filters (product
category or loyalty tier, channel, year) and a number of items. Figures are computed once for every
combination of filters, so any number of questions is answered by one join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lustra.functions.money import line_revenue
from lustra.functions.text import strip, tokens
from lustra.operators.current import current_purchases_clean, current_shoppers
from lustra.operators.retail import IN_STORE, stores_by_reorders
from lustra.session import materialize

# Subjects with the words that ask for them; the first match wins.
SUBJECTS = [
    ("store_reorders", r"\bstores?\b.*\b(reorders?|reordering|restock)\b"),
    ("store_order_value", r"\bstores?\b.*\b(average order value|aov)\b"),
    ("basket_by_tier", r"\bbasket size\b.*\btiers?\b"),
    ("basket", r"\bbasket size\b"),
    ("channel_categories", r"\bcategories\b.*\bonline\b.*\bin stores?\b"),
    ("category_revenue", r"\b(revenue|sales)\b.*\bcategor(y|ies)\b|\bcategor(y|ies)\b.*\b(revenue|sales)\b"),
    ("month_revenue", r"\bmonthly (revenue|sales)\b|\b(revenue|sales) (by|per) month\b"),
    ("organic_share", r"\borganic\b"),
    ("tier_spend", r"\bspend(ing)?\b.*\btiers?\b|\b(bronze|silver|gold|platinum) (members|customers) spend\b"),
    ("customers", r"\bcustomers\b.*\bspend(ing)?\b"),
    ("state_revenue", r"\bstates?\b.*\brevenue\b"),
    ("brand_ratings", r"\bbrands?\b.*\b(rating|rated)\b"),
    ("brand_units", r"\bbrands?\b.*\bunits\b"),
    ("products", r"\bproducts\b.*\b(revenue|sell|selling|sold)\b|\bselling products\b"),
    ("order_count", r"\bhow many orders\b"),
    ("total_revenue", r"\btotal (revenue|sales)\b"),
]
# Subjects that are listed whole; of the others a question gets as many items as it asks for.
WHOLE = ["basket_by_tier", "basket", "channel_categories", "category_revenue", "month_revenue", "tier_spend"]
DEFAULT_ITEMS = 5
FILTERS = ["part", "channel", "year"]


def read_question(text: str | Column) -> Column:
    """What a question asks for: ``subject`` (NULL when no figure covers it), ``part`` (category or
    tier), ``channel``, ``year`` (each empty when not named) and ``items`` (NULL for all)."""
    words = F.regexp_replace(F.array_join(tokens(text), " "), r"\bbest selling (?=[a-z])", "selling ")
    subject = F.lit(None).cast("string")
    for name, pattern in reversed(SUBJECTS):
        subject = F.when(words.rlike(pattern), F.lit(name)).otherwise(subject)
    category = F.regexp_extract(words, r"\b(?:which|selling|top \d+|top) (?!selling)([a-z][a-z ]*?) products\b", 1)
    tier = F.regexp_extract(words, r"\b(bronze|silver|gold|platinum) (?:members|customers)\b", 1)
    online, in_store = words.rlike(r"\bonline\b"), words.rlike(r"\bin stores?\b")
    asked = F.regexp_extract(words, r"\btop (\d{1,4})\b", 1)
    items = (
        F.when(subject.isin(WHOLE), F.lit(None))
        .when(asked != "", asked.cast("int"))
        .when(words.rlike(r"^which \w+ has\b"), 1)
        .otherwise(DEFAULT_ITEMS)
    )
    return F.struct(
        subject.alias("subject"),
        F.when(subject == "products", category).when(subject == "tier_spend", tier).otherwise("").alias("part"),
        F.when(online & ~in_store, "online").when(in_store & ~online, IN_STORE).otherwise("").alias("channel"),
        F.regexp_extract(words, r"\b((?:19|20)\d\d)\b", 1).alias("year"),
        items.cast("int").alias("items"),
    )


def sold_lines_with_orders(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every current line with its exact revenue and, where its order is known, the order's columns."""
    orders = current_purchases_clean(purchases).select("order_id", "customer_id", "store_id", "order_date", "channel")
    # Lines go to their order once, and copies are found there: the join needs no other shuffle.
    once_each = lines.repartition("order_id").dropDuplicates(["order_id", "order_item_id"])
    sold = once_each.select("order_id", "product_id", "quantity", line_revenue().alias("rev"))
    return sold.join(orders, "order_id", "left").withColumn("year", F.year("order_date").cast("string"))


def _every_filter(df: DataFrame, keys: list[str], sums: list[str], filters=("channel", "year")) -> DataFrame:
    """Sums of ``sums`` by ``keys`` for each value of each filter and, as an empty value, for all."""
    known = df.withColumns({f: F.coalesce(F.nullif(F.col(f), F.lit("")), F.lit("unknown")) for f in filters})
    partial = known.groupBy(*keys, *filters).agg(*[F.sum(s).alias(s) for s in sums])
    sides = partial.withColumns({f: F.explode(F.array(F.lit(""), F.col(f))) for f in filters[:1]})
    for f in filters[1:]:
        sides = sides.withColumn(f, F.explode(F.array(F.lit(""), F.col(f))))
    return sides.groupBy(*keys, *filters).agg(*[F.sum(s).alias(s) for s in sums])


def _figures(df: DataFrame, subject: str, label: Column, value: Column, order: list, most: int | None = None,
             unit: str = "%,.2f") -> DataFrame:
    """Rows ``subject, part, channel, year, rank, entry``, ranked within each combination of filters."""
    full = df.withColumns({f: F.lit("") for f in FILTERS if f not in df.columns})
    ranked = full.withColumn("_value", value).withColumn("rank", F.row_number().over(Window.partitionBy(*FILTERS).orderBy(*order)))
    if most is not None:
        ranked = ranked.filter(F.col("rank") <= most)
    entry = F.concat(label, F.coalesce(F.format_string(unit, "_value"), F.lit("unknown")))
    return ranked.select(F.lit(subject).alias("subject"), *FILTERS, "rank", entry.alias("entry"))


def figures(sold: DataFrame, purchases, products, shoppers, stores, stock, most: int) -> DataFrame:
    """The figures behind every subject; ``sold`` is the result of ``sold_lines_with_orders`` and
    ``most`` the largest number of items any question asks for."""
    def named(col):
        return F.concat(F.coalesce(F.nullif(F.col(col), F.lit("")), F.lit("unknown")), F.lit(": "))

    def largest(*keys):
        return [F.desc_nulls_last("_value"), *keys]

    money = F.col("rev").cast("double")
    catalog = products.select("product_id", "product_name", "category", "is_organic", "rating", strip("brand").alias("brand"))
    by_product = _every_filter(sold, ["product_id"], ["rev", "quantity"]).join(catalog, "product_id")
    category_key = F.array_join(tokens("category"), " ")
    in_category = by_product.withColumn("part", F.explode(F.array_distinct(F.array(F.lit(""), F.coalesce(category_key, F.lit(""))))))
    by_brand = by_product.groupBy("brand", "channel", "year").agg(F.sum("quantity").alias("units"))
    by_category = by_product.groupBy("category", "channel", "year").agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("units"))
    organic = by_product.groupBy("channel", "year").agg(
        F.try_divide(100 * F.sum(F.when(F.col("is_organic"), F.col("rev"))).cast("double"), F.sum("rev").cast("double")).alias("share"))
    total = _every_filter(sold, [], ["rev"])

    # Many figures need whole orders, so their lines are added up once.
    orders = materialize(sold.filter(F.col("order_date").isNotNull()).groupBy(
        "order_id", "customer_id", "store_id", "order_date", "channel", "year"
    ).agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("units")), "sold-orders").withColumn("orders", F.lit(1))
    members = current_shoppers(shoppers).select("customer_id", "first_name", "last_name", "loyalty_tier", "state")
    by_customer = _every_filter(orders, ["customer_id"], ["rev"]).join(members, "customer_id")
    tiers = by_customer.groupBy("loyalty_tier", "channel", "year").agg(
        F.try_divide(F.sum("rev").cast("double"), F.count(F.lit(1)).cast("double")).alias("per_buyer"))
    tiers = tiers.withColumn("part", F.explode(F.array_distinct(F.array(F.lit(""), F.lower(F.coalesce("loyalty_tier", F.lit("")))))))
    months = _every_filter(orders.withColumn("month", F.date_format("order_date", "yyyy-MM")), ["month"], ["rev"])
    per_store = _every_filter(orders.filter(F.col("channel") == IN_STORE), ["store_id"], ["rev", "orders"], ("year",)).join(
        stores.select("store_id", "store_name"), "store_id")
    order_value = F.try_divide(money, F.col("orders").cast("double"))
    baskets = orders.withColumn("kind", F.col("channel")).join(members.select("customer_id", "loyalty_tier"), "customer_id", "left")
    basket = F.try_divide(F.col("units").cast("double"), F.col("orders").cast("double"))
    by_kind = _every_filter(baskets, ["kind"], ["units", "orders"])
    by_kind_and_tier = _every_filter(baskets.filter(F.col("loyalty_tier").isNotNull()), ["kind", "loyalty_tier"], ["units", "orders"])
    counted = current_purchases_clean(purchases).select(
        "channel", F.year("order_date").cast("string").alias("year"), F.lit(1).alias("orders"))
    ratings = catalog.groupBy("brand").agg(F.avg("rating").alias("rating"), F.count("rating").alias("rated")).filter("rated > 0")

    parts = [
        _figures(in_category, "products", F.concat("product_name", F.lit(" by "), "brand", F.lit(": $")), money, largest("product_id"), most),
        _figures(by_brand, "brand_units", named("brand"), F.col("units"), largest("brand"), most, "%,d units"),
        _figures(ratings, "brand_ratings", named("brand"), F.col("rating"), largest(F.desc("rated"), "brand"), most),
        _figures(by_category, "category_revenue", F.concat(named("category"), F.lit("$")), money, largest("category")),
        _figures(by_category.filter("channel <> '' AND channel <> 'unknown'").withColumnRenamed("channel", "kind"), "channel_categories",
                 F.concat("kind", F.lit(" "), named("category")), F.col("units"), ["kind", *largest("category")], None, "%,d units"),
        _figures(organic, "organic_share", F.lit("organic products: "), F.col("share"), largest(), None, "%.2f%% of revenue"),
        _figures(total, "total_revenue", F.lit("total revenue: $"), money, largest()),
        _figures(by_customer, "customers", F.concat_ws("", F.concat_ws(" ", "first_name", "last_name"), F.lit(": $")), money,
                 largest("customer_id"), most),
        _figures(tiers, "tier_spend", named("loyalty_tier"), F.col("per_buyer"), largest("loyalty_tier"), None, "$%,.2f per buyer"),
        _figures(by_customer.groupBy("state", "channel", "year").agg(F.sum("rev").alias("rev")), "state_revenue",
                 F.concat(named("state"), F.lit("$")), money, largest("state"), most),
        _figures(months, "month_revenue", F.concat(named("month"), F.lit("$")), money, ["month"]),
        _figures(per_store, "store_order_value", F.concat(named("store_name"), F.lit("$")), order_value, largest("store_id"), most),
        _figures(by_kind, "basket", named("kind"), basket, ["kind"], None, "%.2f units"),
        _figures(by_kind_and_tier, "basket_by_tier", F.concat("kind", F.lit(" "), named("loyalty_tier")), basket,
                 ["kind", "loyalty_tier"], None, "%.2f units"),
        _figures(_every_filter(counted, [], ["orders"]), "order_count", F.lit("orders: "), F.col("orders"), largest(), None, "%,d"),
        _figures(stores_by_reorders(stock, stores, most), "store_reorders", named("store_name"), F.col("reorder_count"),
                 largest("store_id"), most, "%,d products to reorder"),
    ]
    return reduce(DataFrame.unionByName, parts)


def answer_with_figures(asked: DataFrame, facts: DataFrame, key: str = "query") -> DataFrame:
    """Per question with figures: ``key, data_answer``; ``asked`` holds the fields of ``read_question``."""
    found = asked.join(facts, ["subject", *FILTERS]).filter(F.col("items").isNull() | (F.col("rank") <= F.col("items")))
    entries = F.sort_array(F.collect_list(F.struct("rank", "entry")))
    return found.groupBy(key).agg(entries.alias("_e")).select(
        key, F.array_join(F.transform("_e", lambda e: e["entry"]), "; ").alias("data_answer"))
