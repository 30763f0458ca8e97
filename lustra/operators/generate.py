"""Seeded synthetic retail tables, generated distributed from the ids they are given.

Every random draw is a hash, not a generator state: ``u(seed, field, key)`` is the first 13 hex
digits of ``md5("seed:field:key")`` divided by 2^52, a uniform value in [0, 1). Rows therefore
come out the same under any partitioning, on any cluster, and can be stated in SQL. Each draw
uses its own field name. Ids are placed in order by a distributed rank (range partitioning plus
per-partition offsets), never by a window over the whole table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TWO_52 = float(2 ** 52)

# Customer vocabulary: given names, family names, and states with some of their cities.
FIRST_NAMES = ["Ava", "Mia", "Zoe", "Lena", "Nora", "Iris", "Ruby", "Jade", "Maya", "Elena", "Sofia", "Chloe",
               "Hana", "Priya", "Leila", "Tess", "Noah", "Liam", "Omar", "Theo", "Ravi", "Marco", "Diego", "Sam"]
LAST_NAMES = ["Reyes", "Novak", "Okafor", "Lindqvist", "Moreau", "Tanaka", "Haddad", "Kowalski", "Silva", "Brennan",
              "Castillo", "Dubois", "Ibarra", "Jensen", "Khan", "Larsen", "Mendes", "Nakamura", "Ortiz", "Petrov",
              "Quinn", "Rossi", "Sato", "Varga"]
STATE_CITIES = [
    ("California", ["Los Angeles", "San Diego", "San Jose", "Sacramento"]),
    ("Texas", ["Houston", "Austin", "Dallas", "San Antonio"]),
    ("New York", ["New York", "Buffalo", "Rochester"]),
    ("Florida", ["Miami", "Orlando", "Tampa", "Jacksonville"]),
    ("Illinois", ["Chicago", "Springfield", "Naperville"]),
    ("Washington", ["Seattle", "Spokane", "Tacoma"]),
    ("Georgia", ["Atlanta", "Savannah", "Augusta"]),
    ("Colorado", ["Denver", "Boulder", "Aurora"]),
    ("Arizona", ["Phoenix", "Tucson", "Mesa"]),
    ("Massachusetts", ["Boston", "Worcester", "Cambridge"]),
]
EMAIL_DOMAIN = "members.example"
TIERS = [("Bronze", 0.40), ("Silver", 0.30), ("Gold", 0.20), ("Platinum", 0.10)]
CHANNELS = ["online", "in-store"]
SKIN_TYPES = ["oily", "dry", "combination", "normal", "sensitive"]
SIGNUP_FIRST, SIGNUP_LAST = dt.date(2019, 1, 1), dt.date(2024, 12, 31)

# Catalog: brands, and the taxonomy of (category, subcategory, product name, low price, high price).
BRANDS = ["Aurelle", "Bloomwell", "Cedar & Sage", "Dewlight", "Evera", "Fernhaven", "Glowrise", "Halcyon",
          "Iris Lane", "Juniper Ray", "Kindred", "Lumis"]
TAXONOMY = [
    ("Skincare", "Face Wash", "Oat Milk Morning Wash", 6.5, 17.5),
    ("Skincare", "Face Wash", "Charcoal Evening Bar", 5.0, 13.0),
    ("Skincare", "Toners", "Birch Water Toner", 9.5, 21.0),
    ("Skincare", "Creams", "Barley Day Cream", 17.5, 41.0),
    ("Skincare", "Creams", "Plum Seed Overnight Cream", 22.5, 57.5),
    ("Skincare", "Eye Care", "Cornflower Eye Gel", 13.5, 36.0),
    ("Skincare", "Lip Care", "Beeswax Winter Stick", 2.5, 7.5),
    ("Haircare", "Wash", "Nettle Scalp Wash", 6.0, 19.5),
    ("Haircare", "Wash", "Solid Travel Hair Soap", 7.0, 15.5),
    ("Haircare", "Rinse", "Apple Vinegar Rinse", 8.5, 18.0),
    ("Haircare", "Oils", "Argan Tip Drops", 11.5, 33.5),
    ("Haircare", "Shaping", "Salt Water Wave Mist", 9.0, 22.5),
    ("Haircare", "Shaping", "Flax Curl Jelly", 10.5, 23.5),
    ("Makeup", "Base", "Sheer Tint Drops", 15.5, 37.0),
    ("Makeup", "Base", "Rice Setting Dust", 12.5, 27.5),
    ("Makeup", "Eye Colour", "Graphite Eye Crayon", 5.5, 14.5),
    ("Makeup", "Eye Colour", "Single Shimmer Pot", 6.5, 16.5),
    ("Makeup", "Lip Colour", "Berry Stain Marker", 8.0, 19.0),
    ("Makeup", "Brows", "Clear Brow Wax", 7.5, 20.5),
    ("Nail Care", "Colour", "Seven-Free Lacquer", 6.0, 12.5),
    ("Nail Care", "Colour", "Chalk Finish Lacquer", 6.5, 13.5),
    ("Nail Care", "Care", "Almond Nail Butter", 5.5, 11.0),
    ("Nail Care", "Removal", "Soy Lacquer Remover", 4.5, 9.5),
    ("Fragrance", "Sprays", "Rain on Slate", 36.0, 88.0),
    ("Fragrance", "Sprays", "Orchard at Dusk", 34.0, 82.0),
    ("Fragrance", "Solids", "Fig Leaf Scent Tin", 15.0, 29.0),
    ("Fragrance", "Home", "Linen Cupboard Sachet", 6.0, 14.0),
    ("Bath & Body", "Soap", "Goat Milk Hand Soap", 3.5, 9.0),
    ("Bath & Body", "Soap", "Pine Tar Block", 4.0, 10.5),
    ("Bath & Body", "Soaking", "Lavender Fizz Tablet", 2.5, 6.5),
    ("Bath & Body", "Body Oils", "Sunflower Dry Oil", 12.0, 26.5),
    ("Bath & Body", "Foot Care", "Peppermint Foot Paste", 6.5, 15.0),
    ("Tools", "Hair Tools", "Boar Bristle Paddle", 14.5, 46.0),
    ("Tools", "Hair Tools", "Wide Wooden Comb", 5.5, 13.5),
    ("Tools", "Face Tools", "Muslin Cloth Trio", 7.0, 12.0),
    ("Tools", "Face Tools", "Folding Pocket Mirror", 6.0, 21.5),
    ("Tools", "Storage", "Roll-Up Wash Bag", 16.0, 43.0),
]

# Store locations (store name, city, state, zip code) and formats (share, floor area range,
# share of the catalog carried, maximum stock and stock range).
LOCATIONS = [
    ("Harbor Point", "Boston", "Massachusetts", "02110"),
    ("Back Bay", "Boston", "Massachusetts", "02116"),
    ("Cambridge Commons", "Cambridge", "Massachusetts", "02138"),
    ("Nassau Street", "Princeton", "New Jersey", "08542"),
    ("Midtown", "New York", "New York", "10018"),
    ("SoHo", "New York", "New York", "10012"),
    ("Lakeshore", "Chicago", "Illinois", "60611"),
    ("Wicker Park", "Chicago", "Illinois", "60622"),
    ("Pike Market", "Seattle", "Washington", "98101"),
    ("Pearl District", "Portland", "Oregon", "97209"),
    ("Union Plaza", "San Francisco", "California", "94108"),
    ("Sunset Strip", "Los Angeles", "California", "90069"),
    ("Gaslamp", "San Diego", "California", "92101"),
    ("South Congress", "Austin", "Texas", "78704"),
    ("Galleria", "Houston", "Texas", "77056"),
    ("Brickell", "Miami", "Florida", "33131"),
    ("Buckhead", "Atlanta", "Georgia", "30305"),
    ("LoDo", "Denver", "Colorado", "80202"),
    ("Old Town", "Scottsdale", "Arizona", "85251"),
    ("Center City", "Philadelphia", "Pennsylvania", "19103"),
]


@dataclass(frozen=True)
class StoreFormat:
    name: str
    share: float
    sqft: tuple[int, int]
    carried: float
    stock: tuple[int, int]


FORMATS = [
    StoreFormat("Flagship", 0.10, (8000, 15000), 0.90, (10, 159)),
    StoreFormat("Standard", 0.60, (3000, 7000), 0.70, (5, 104)),
    StoreFormat("Express", 0.30, (800, 2500), 0.40, (2, 41)),
]
OPENED_FIRST, OPENED_LAST = dt.date(2010, 1, 1), dt.date(2024, 6, 30)

ORDER_FIRST = dt.date(2023, 1, 1)
ORDER_DAYS = 730
IN_STORE_SHARE = 0.60
PAYMENTS = [("Credit Card", 0.40), ("Debit Card", 0.25), ("Digital Wallet", 0.15), ("Gift Card", 0.12), ("Cash", 0.08)]
TOTAL_LOG_MEAN, TOTAL_LOG_SD = 3.5, 0.7
TOTAL_MIN, TOTAL_MAX = 5.0, 500.0
ORDER_DISCOUNT_SHARE, ORDER_DISCOUNT_RANGE = 0.30, (0.05, 0.25)
MAX_LINES = 6
QUANTITY_STEPS = [(1, 0.60), (2, 0.80), (3, 0.90)]
LINE_DISCOUNT_SHARE, LINE_DISCOUNT_RANGE = 0.20, (0.05, 0.30)
RESTOCK_DAYS = 90
REORDER_RANGE = (0.10, 0.25)


def u(seed: int, field: str, key) -> Column:
    """The uniform draw for (seed, field, key), in [0, 1)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), k.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(TWO_52)


def pick(values: list, draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(draw * len(values)) + 1).cast("int"))


def weighted(choices: list[tuple[str, float]], draw: Column) -> Column:
    out = None
    acc = 0.0
    for label, share in choices[:-1]:
        acc += share
        out = F.when(draw < F.lit(acc), F.lit(label)) if out is None else out.when(draw < F.lit(acc), F.lit(label))
    return out.otherwise(F.lit(choices[-1][0]))


def round_to(x: Column, places: int) -> Column:
    scale = float(10 ** places)
    return F.floor(x * scale + 0.5) / scale


def uniform_int(lo: int, hi: int, draw: Column) -> Column:
    return (F.lit(lo) + F.floor(draw * (hi - lo + 1))).cast("int")


def uniform_date(first: dt.date, last: dt.date, draw: Column) -> Column:
    days = (last - first).days + 1
    return F.date_add(F.lit(first), F.floor(draw * days).cast("int"))


def ranked(ids: DataFrame, key: str, rank: str = "rank") -> DataFrame:
    """``ids`` with ``rank`` = 1-based position of ``key`` in ascending order, computed without
    moving the table into one partition."""
    parts = max(1, ids.sparkSession.sparkContext.defaultParallelism)
    ordered = ids.select(key).distinct().repartitionByRange(parts, key).withColumn("_pid", F.spark_partition_id())
    ordered = ordered.persist()
    counts = sorted((r["_pid"], r["n"]) for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = {}, 0
    for pid, n in counts:
        offsets[pid] = total
        total += n
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else F.create_map()
    w = Window.partitionBy("_pid").orderBy(key)
    return ordered.select(
        key, (F.coalesce(F.element_at(offset_map, F.col("_pid")), F.lit(0)) + F.row_number().over(w)).cast("long").alias(rank)
    )


def gen_customers(ids: DataFrame, seed: int = 42) -> DataFrame:
    """One customer per distinct id, with names, email, tier, channel, skin type, place and signup."""
    k = "customer_id"
    base = ids.select(k).distinct()
    state_idx = F.floor(u(seed, "state", k) * len(STATE_CITIES)).cast("int")
    cities = F.array(*[F.array(*[F.lit(c) for c in cs]) for _, cs in STATE_CITIES])
    city_list = F.element_at(cities, state_idx + 1)
    first = pick(FIRST_NAMES, u(seed, "first_name", k))
    last = pick(LAST_NAMES, u(seed, "last_name", k))
    return base.select(
        k,
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.col(k).cast("string"), F.lit("@" + EMAIL_DOMAIN)).alias("email"),
        weighted(TIERS, u(seed, "tier", k)).alias("loyalty_tier"),
        pick(CHANNELS, u(seed, "channel", k)).alias("preferred_channel"),
        pick(SKIN_TYPES, u(seed, "skin_type", k)).alias("skin_type"),
        F.element_at(city_list, (F.floor(u(seed, "city", k) * F.size(city_list)) + 1).cast("int")).alias("city"),
        F.element_at(F.array(*[F.lit(s) for s, _ in STATE_CITIES]), state_idx + 1).alias("state"),
        uniform_date(SIGNUP_FIRST, SIGNUP_LAST, u(seed, "signup", k)).alias("signup_date"),
    )


def gen_products(ids: DataFrame, seed: int = 123) -> DataFrame:
    """One product per distinct id; the k-th id takes taxonomy entry (k - 1) mod its size."""
    k = "product_id"
    entry = ((F.col("rank") - 1) % len(TAXONOMY) + 1).cast("int")

    def field(i):
        return F.element_at(F.array(*[F.lit(t[i]) for t in TAXONOMY]), entry)

    lo, hi = field(3), field(4)
    return ranked(ids, k).select(
        k,
        pick(BRANDS, u(seed, "brand", k)).alias("brand"),
        field(2).alias("product_name"),
        field(0).alias("category"),
        field(1).alias("subcategory"),
        round_to(lo + u(seed, "price", k) * (hi - lo), 2).alias("unit_price"),
        (u(seed, "organic", k) < F.lit(0.25)).alias("is_organic"),
        round_to(F.lit(2.5) + u(seed, "rating", k) * F.lit(2.5), 1).alias("rating"),
    )


def _format_of(draw: Column) -> Column:
    return weighted([(f.name, f.share) for f in FORMATS], draw)


def _by_format(store_type: Column, values: dict) -> Column:
    out = None
    for name, v in values.items():
        out = F.when(store_type == name, v) if out is None else out.when(store_type == name, v)
    return out


def gen_stores(ids: DataFrame, seed: int = 99) -> DataFrame:
    """One store per distinct id; locations are cycled in ascending id order."""
    k = "store_id"
    loc = ((F.col("rank") - 1) % len(LOCATIONS) + 1).cast("int")

    def field(i):
        return F.element_at(F.array(*[F.lit(t[i]) for t in LOCATIONS]), loc)

    typed = ranked(ids, k).withColumn("store_type", _format_of(u(seed, "format", k)))
    sqft = _by_format(F.col("store_type"), {f.name: uniform_int(*f.sqft, u(seed, "sqft", k)) for f in FORMATS})
    return typed.select(
        k, field(0).alias("store_name"), field(1).alias("city"), field(2).alias("state"), field(3).alias("zip_code"),
        sqft.alias("square_footage"), "store_type",
        uniform_date(OPENED_FIRST, OPENED_LAST, u(seed, "opened", k)).alias("opening_date"),
        F.concat_ws(" ", pick(FIRST_NAMES, u(seed, "manager_first", k)), pick(LAST_NAMES, u(seed, "manager_last", k))).alias("manager_name"),
    )


def gen_orders(order_ids: DataFrame, customer_ids: DataFrame, store_ids: DataFrame, seed: int = 42) -> DataFrame:
    """One order header per distinct id, with a uniform customer, channel, store, date,
    payment method and a log-normal order total."""
    k = "order_id"
    customers = ranked(customer_ids, "customer_id", "_crank")
    stores = ranked(store_ids, "store_id", "_srank")
    n_c = customers.count()
    n_s = stores.count()
    base = order_ids.select(k).distinct()
    in_store = u(seed, "channel", k) < F.lit(IN_STORE_SHARE)
    z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u(seed, "z1", k))) * F.cos(F.lit(2.0 * 3.141592653589793) * u(seed, "z2", k))
    total_amt = F.least(F.greatest(round_to(F.exp(F.lit(TOTAL_LOG_MEAN) + F.lit(TOTAL_LOG_SD) * z), 2), F.lit(TOTAL_MIN)), F.lit(TOTAL_MAX))
    lo, hi = ORDER_DISCOUNT_RANGE
    drafted = base.select(
        k,
        (F.floor(u(seed, "customer", k) * n_c) + 1).cast("long").alias("_crank"),
        F.when(in_store, F.lit("in-store")).otherwise(F.lit("online")).alias("channel"),
        F.when(in_store, (F.floor(u(seed, "store", k) * n_s) + 1).cast("long")).alias("_srank"),
        F.date_add(F.lit(ORDER_FIRST), F.floor(u(seed, "day", k) * ORDER_DAYS).cast("int")).alias("order_date"),
        weighted(PAYMENTS, u(seed, "payment", k)).alias("payment_method"),
        total_amt.alias("total_amount"),
        (u(seed, "discounted", k) < F.lit(ORDER_DISCOUNT_SHARE)).alias("_disc"),
        (F.lit(lo) + u(seed, "discount", k) * F.lit(hi - lo)).alias("_rate"),
    )
    return (
        drafted.join(customers, "_crank", "left")
        .join(stores, "_srank", "left")
        .select(
            k, "customer_id", "channel", "store_id", "order_date", "payment_method", "total_amount",
            F.when(F.col("_disc"), round_to(F.col("total_amount") * F.col("_rate"), 2)).otherwise(F.lit(0.0)).alias("discount_amount"),
        )
    )


def gen_order_items(orders: DataFrame, products: DataFrame, seed: int = 50) -> DataFrame:
    """One to six lines per order, each with a uniform product at its list price, the quantity
    steps and an occasional line discount."""
    prods = ranked(products, "product_id", "_prank").join(products.select("product_id", "unit_price"), "product_id")
    n_p = prods.count()
    lines = orders.select("order_id").distinct().select(
        "order_id", F.explode(F.sequence(F.lit(1), (F.floor(u(seed, "lines", "order_id") * MAX_LINES) + 1).cast("int"))).alias("line")
    ).withColumn("order_item_id", F.col("order_id") * 10 + F.col("line"))
    k = "order_item_id"
    qty = None
    for value, cut in QUANTITY_STEPS:
        cond = u(seed, f"quantity{value}", k) < F.lit(cut)
        qty = F.when(cond, F.lit(value)) if qty is None else qty.when(cond, F.lit(value))
    qty = qty.otherwise(uniform_int(3, 5, u(seed, "quantity_tail", k)))
    lo, hi = LINE_DISCOUNT_RANGE
    drafted = lines.select(
        k, "order_id",
        (F.floor(u(seed, "product", k) * n_p) + 1).cast("long").alias("_prank"),
        qty.cast("int").alias("quantity"),
        F.when(u(seed, "discounted", k) < F.lit(LINE_DISCOUNT_SHARE),
               round_to(F.lit(lo) + u(seed, "discount", k) * F.lit(hi - lo), 2)).otherwise(F.lit(0.0)).alias("discount_pct"),
    )
    return drafted.join(prods, "_prank").select(k, "order_id", "product_id", "quantity", "unit_price", "discount_pct")


def gen_inventory(stores: DataFrame, products: DataFrame, as_of: str = "2024-12-31", seed: int = 60,
                  reorder_basis: str = "capacity") -> DataFrame:
    """Stock rows for the store-product pairs each store carries, by format.

    Pairs are generated per store by exploding the catalog's rank range and joining the ranked
    catalog on it, so the work is spread over the stores' tasks.
    """
    prods = ranked(products, "product_id", "_prank")
    n_p = prods.count()
    carried = _by_format(F.col("store_type"), {f.name: F.lit(f.carried) for f in FORMATS})
    # The store table is small and may sit in one partition; spread the stores over the cluster
    # first so that every task generates the pairs of only a few stores.
    spread = stores.select("store_id", "store_type").repartition(
        max(1, stores.sparkSession.sparkContext.defaultParallelism), "store_id")
    pairs = spread.select("store_id", "store_type", F.explode(F.sequence(F.lit(1), F.lit(max(n_p, 1)).cast("long"))).alias("_prank"))
    pair_key = F.concat_ws("-", F.col("store_id").cast("string"), F.col("product_id").cast("string"))
    kept = pairs.join(prods, "_prank").filter(u(seed, "carried", pair_key) < carried)
    qty = _by_format(F.col("store_type"), {f.name: uniform_int(*f.stock, u(seed, "stock", pair_key)) for f in FORMATS})
    cap = _by_format(F.col("store_type"), {f.name: F.lit(f.stock[1]) for f in FORMATS})
    lo, hi = REORDER_RANGE
    share = F.lit(lo) + u(seed, "reorder", pair_key) * F.lit(hi - lo)
    basis = cap if reorder_basis == "capacity" else F.col("quantity_on_hand")
    stocked = kept.withColumn("quantity_on_hand", qty)
    return stocked.select(
        "store_id", "product_id", "quantity_on_hand",
        F.floor(basis * share).cast("int").alias("reorder_point"),
        F.date_sub(F.lit(as_of).cast("date"), F.floor(u(seed, "restocked", pair_key) * RESTOCK_DAYS).cast("int")).alias("last_restocked_date"),
    ).withColumn("needs_reorder", F.col("quantity_on_hand") <= F.col("reorder_point"))
