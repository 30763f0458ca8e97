"""Generator jobs: seeded synthetic retail tables for the ids of the given feeds, and the build
that generates, publishes, profiles and counts all six."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.operators import generate as gen
from lustra.operators import profile as prof
from lustra.sources.catalog import publish_table, table_row_counts
from lustra.sources.feeds import Feeds

AS_OF = "2024-12-31"


def _d(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def u_sql(seed: int, field: str, key: str) -> str:
    return (f"(CAST('0x' || substr(md5(concat_ws(':', '{seed}', '{field}', CAST({key} AS VARCHAR))), 1, 13) AS BIGINT)"
            f" / {_d(gen.TWO_52)})")


def _list(values) -> str:
    return "[" + ", ".join(_d(v) if isinstance(v, float) else "'" + str(v).replace("'", "''") + "'" for v in values) + "]"


def pick_sql(values, draw: str) -> str:
    return f"{_list(values)}[CAST(floor({draw} * {len(values)}) AS INTEGER) + 1]"


def weighted_sql(choices, draw: str) -> str:
    acc, parts = 0.0, []
    for label, share in choices[:-1]:
        acc += share
        parts.append(f"WHEN {draw} < {_d(acc)} THEN '{label}'")
    return f"(CASE {' '.join(parts)} ELSE '{choices[-1][0]}' END)"


def round_sql(x: str, places: int) -> str:
    scale = float(10 ** places)
    return f"(floor(({x}) * {_d(scale)} + {_d(0.5)}) / {_d(scale)})"


def uint_sql(lo: int, hi: int, draw: str) -> str:
    return f"CAST({lo} + floor({draw} * {hi - lo + 1}) AS INTEGER)"


def udate_sql(first: dt.date, last: dt.date, draw: str) -> str:
    days = (last - first).days + 1
    return f"CAST(DATE '{first.isoformat()}' + CAST(floor({draw} * {days}) AS INTEGER) AS DATE)"


def _by_format_sql(values: dict) -> str:
    return "(CASE " + " ".join(f"WHEN store_type = '{k}' THEN {v}" for k, v in values.items()) + " END)"


def _rank_sql(table: str, key: str, rank: str) -> str:
    return f"(SELECT {key}, row_number() OVER (ORDER BY {key}) AS {rank} FROM (SELECT DISTINCT {key} FROM {table}))"


_STATES = [s for s, _ in gen.STATE_CITIES]
_CITY_LISTS = "[" + ", ".join(_list(cs) for _, cs in gen.STATE_CITIES) + "]"


def _customers_sql(table: str = "shoppers", seed: int = 42) -> str:
    k = "customer_id"
    first = pick_sql(gen.FIRST_NAMES, u_sql(seed, "first_name", k))
    last = pick_sql(gen.LAST_NAMES, u_sql(seed, "last_name", k))
    return f"""
SELECT customer_id, first_name, last_name,
  lower(first_name) || '.' || lower(last_name) || CAST(customer_id AS VARCHAR) || '@{gen.EMAIL_DOMAIN}' AS email,
  loyalty_tier, preferred_channel, skin_type,
  cities[CAST(floor(ucity * len(cities)) AS INTEGER) + 1] AS city, state, signup_date
FROM (
  SELECT customer_id, {first} AS first_name, {last} AS last_name,
    {weighted_sql(gen.TIERS, u_sql(seed, 'tier', k))} AS loyalty_tier,
    {pick_sql(gen.CHANNELS, u_sql(seed, 'channel', k))} AS preferred_channel,
    {pick_sql(gen.SKIN_TYPES, u_sql(seed, 'skin_type', k))} AS skin_type,
    {_CITY_LISTS}[CAST(floor({u_sql(seed, 'state', k)} * {len(_STATES)}) AS INTEGER) + 1] AS cities,
    {u_sql(seed, 'city', k)} AS ucity,
    {_list(_STATES)}[CAST(floor({u_sql(seed, 'state', k)} * {len(_STATES)}) AS INTEGER) + 1] AS state,
    {udate_sql(gen.SIGNUP_FIRST, gen.SIGNUP_LAST, u_sql(seed, 'signup', k))} AS signup_date
  FROM (SELECT DISTINCT customer_id FROM {table}))"""


GEN_CUSTOMERS_SQL = _customers_sql()


def _products_sql(table: str = "products", seed: int = 123) -> str:
    k = "product_id"
    n = len(gen.TAXONOMY)

    def col(i):
        return f"{_list([t[i] for t in gen.TAXONOMY])}[entry]"

    return f"""
SELECT product_id, {pick_sql(gen.BRANDS, u_sql(seed, 'brand', k))} AS brand, {col(2)} AS product_name,
  {col(0)} AS category, {col(1)} AS subcategory,
  {round_sql(f"{col(3)} + {u_sql(seed, 'price', k)} * ({col(4)} - {col(3)})", 2)} AS unit_price,
  {u_sql(seed, 'organic', k)} < {_d(0.25)} AS is_organic,
  {round_sql(f"{_d(2.5)} + {u_sql(seed, 'rating', k)} * {_d(2.5)}", 1)} AS rating
FROM (SELECT product_id, CAST((rank - 1) % {n} + 1 AS INTEGER) AS entry FROM {_rank_sql(table, k, 'rank')})"""


GEN_PRODUCTS_SQL = _products_sql()


def _stores_sql(table: str = "stores", seed: int = 99) -> str:
    k = "store_id"
    n = len(gen.LOCATIONS)

    def col(i):
        return f"{_list([t[i] for t in gen.LOCATIONS])}[loc]"

    sqft = _by_format_sql({f.name: uint_sql(*f.sqft, u_sql(seed, 'sqft', k)) for f in gen.FORMATS})
    fmt = weighted_sql([(f.name, f.share) for f in gen.FORMATS], u_sql(seed, 'format', k))
    return f"""
SELECT store_id, store_name, city, state, zip_code, {sqft} AS square_footage, store_type, opening_date, manager_name
FROM (
  SELECT store_id, {col(0)} AS store_name, {col(1)} AS city, {col(2)} AS state, {col(3)} AS zip_code, {fmt} AS store_type,
    {udate_sql(gen.OPENED_FIRST, gen.OPENED_LAST, u_sql(seed, 'opened', k))} AS opening_date,
    {pick_sql(gen.FIRST_NAMES, u_sql(seed, 'manager_first', k))} || ' ' || {pick_sql(gen.LAST_NAMES, u_sql(seed, 'manager_last', k))} AS manager_name
  FROM (SELECT store_id, CAST((rank - 1) % {n} + 1 AS INTEGER) AS loc FROM {_rank_sql(table, k, 'rank')}))"""


GEN_STORES_SQL = _stores_sql()


def _orders_sql(orders: str = "purchases", customers: str = "shoppers", stores: str = "stores", seed: int = 42) -> str:
    k = "order_id"
    lo, hi = gen.ORDER_DISCOUNT_RANGE
    z = (f"(sqrt({_d(-2.0)} * ln({_d(1.0)} - {u_sql(seed, 'z1', k)})) * "
         f"cos({_d(2.0 * 3.141592653589793)} * {u_sql(seed, 'z2', k)}))")
    total = f"least(greatest({round_sql(f'exp({_d(gen.TOTAL_LOG_MEAN)} + {_d(gen.TOTAL_LOG_SD)} * {z})', 2)}, {_d(gen.TOTAL_MIN)}), {_d(gen.TOTAL_MAX)})"
    return f"""
WITH c AS {_rank_sql(customers, 'customer_id', '_crank')}, s AS {_rank_sql(stores, 'store_id', '_srank')},
d AS (
  SELECT order_id,
    CAST(floor({u_sql(seed, 'customer', k)} * (SELECT COUNT(*) FROM c)) + 1 AS BIGINT) AS _crank,
    CASE WHEN {u_sql(seed, 'channel', k)} < {_d(gen.IN_STORE_SHARE)} THEN 'in-store' ELSE 'online' END AS channel,
    CASE WHEN {u_sql(seed, 'channel', k)} < {_d(gen.IN_STORE_SHARE)} THEN CAST(floor({u_sql(seed, 'store', k)} * (SELECT COUNT(*) FROM s)) + 1 AS BIGINT) END AS _srank,
    CAST(DATE '{gen.ORDER_FIRST.isoformat()}' + CAST(floor({u_sql(seed, 'day', k)} * {gen.ORDER_DAYS}) AS INTEGER) AS DATE) AS order_date,
    {weighted_sql(gen.PAYMENTS, u_sql(seed, 'payment', k))} AS payment_method,
    {total} AS total_amount,
    {u_sql(seed, 'discounted', k)} < {_d(gen.ORDER_DISCOUNT_SHARE)} AS _disc,
    {_d(lo)} + {u_sql(seed, 'discount', k)} * {_d(hi - lo)} AS _rate
  FROM (SELECT DISTINCT order_id FROM {orders}))
SELECT d.order_id, c.customer_id, d.channel, s.store_id, d.order_date, d.payment_method, d.total_amount,
  CASE WHEN _disc THEN {round_sql('d.total_amount * _rate', 2)} ELSE {_d(0.0)} END AS discount_amount
FROM d LEFT JOIN c USING (_crank) LEFT JOIN s USING (_srank)"""


GEN_ORDERS_SQL = _orders_sql()


def _order_items_sql(orders: str = "purchases", products: str = "products", seed: int = 50) -> str:
    k = "order_item_id"
    qty = "CASE " + " ".join(
        f"WHEN {u_sql(seed, f'quantity{v}', k)} < {_d(cut)} THEN {v}" for v, cut in gen.QUANTITY_STEPS
    ) + f" ELSE {uint_sql(3, 5, u_sql(seed, 'quantity_tail', k))} END"
    lo, hi = gen.LINE_DISCOUNT_RANGE
    disc = (f"CASE WHEN {u_sql(seed, 'discounted', k)} < {_d(gen.LINE_DISCOUNT_SHARE)} "
            f"THEN {round_sql(f'{_d(lo)} + {u_sql(seed, 'discount', k)} * {_d(hi - lo)}', 2)} ELSE {_d(0.0)} END")
    return f"""
WITH p AS (SELECT r._prank, r.product_id, x.unit_price FROM {_rank_sql(products, 'product_id', '_prank')} r
           JOIN {products} x USING (product_id)),
o AS (SELECT DISTINCT order_id FROM {orders}),
l AS (SELECT order_id, unnest(range(1, CAST(floor({u_sql(seed, 'lines', 'order_id')} * {gen.MAX_LINES}) AS BIGINT) + 2)) AS line FROM o),
d AS (SELECT order_id * 10 + line AS order_item_id, order_id FROM l),
e AS (SELECT order_item_id, order_id, CAST(floor({u_sql(seed, 'product', k)} * (SELECT COUNT(*) FROM p)) + 1 AS BIGINT) AS _prank,
        CAST({qty} AS INTEGER) AS quantity, {disc} AS discount_pct FROM d)
SELECT e.order_item_id, e.order_id, p.product_id, e.quantity, p.unit_price, e.discount_pct FROM e JOIN p USING (_prank)"""


GEN_ORDER_ITEMS_SQL = _order_items_sql()


def _inventory_sql(stores: str = "stores", products: str = "products", seed: int = 60, as_of: str = AS_OF) -> str:
    key = "concat_ws('-', CAST(store_id AS VARCHAR), CAST(product_id AS VARCHAR))"
    carried = _by_format_sql({f.name: _d(f.carried) for f in gen.FORMATS})
    qty = _by_format_sql({f.name: uint_sql(*f.stock, u_sql(seed, 'stock', key)) for f in gen.FORMATS})
    cap = _by_format_sql({f.name: str(f.stock[1]) for f in gen.FORMATS})
    lo, hi = gen.REORDER_RANGE
    return f"""
WITH pairs AS (SELECT s.store_id, s.store_type, p.product_id FROM {stores} s CROSS JOIN (SELECT DISTINCT product_id FROM {products}) p),
kept AS (SELECT *, {qty} AS quantity_on_hand FROM pairs WHERE {u_sql(seed, 'carried', key)} < {carried})
SELECT store_id, product_id, quantity_on_hand,
  CAST(floor({cap} * ({_d(lo)} + {u_sql(seed, 'reorder', key)} * {_d(hi - lo)})) AS INTEGER) AS reorder_point,
  CAST(DATE '{as_of}' - CAST(floor({u_sql(seed, 'restocked', key)} * {gen.RESTOCK_DAYS}) AS INTEGER) AS DATE) AS last_restocked_date,
  quantity_on_hand <= CAST(floor({cap} * ({_d(lo)} + {u_sql(seed, 'reorder', key)} * {_d(hi - lo)})) AS INTEGER) AS needs_reorder
FROM kept"""


GEN_INVENTORY_SQL = _inventory_sql()


def gen_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic customers for the shopper ids of the folder."""
    return gen.gen_customers(Feeds(spark, folder).shoppers.select("customer_id"))


def gen_products(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic catalog for the product ids of the folder."""
    return gen.gen_products(Feeds(spark, folder).products.select("product_id"))


def gen_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic stores for the store ids of the folder."""
    return gen.gen_stores(Feeds(spark, folder).stores.select("store_id"))


def gen_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic order headers for the order ids of the folder."""
    f = Feeds(spark, folder)
    return gen.gen_orders(f.purchases.select("order_id"), f.shoppers.select("customer_id"), f.stores.select("store_id"))


def gen_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic order lines for the order ids of the folder, priced from its catalog."""
    f = Feeds(spark, folder)
    return gen.gen_order_items(f.purchases.select("order_id"), f.products.select("product_id", "unit_price"))


def gen_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic stock rows for the folder's stores and products."""
    f = Feeds(spark, folder)
    return gen.gen_inventory(f.stores.select("store_id", "store_type"), f.products.select("product_id"), as_of=AS_OF)


DESCRIPTIONS = {
    "customers": ("Synthetic loyalty members", {
        "customer_id": "Key", "first_name": "Given name", "last_name": "Family name", "email": "Made-up address, one per member",
        "loyalty_tier": "Bronze, Silver, Gold or Platinum", "preferred_channel": "Where the member says they like to shop",
        "skin_type": "Skin type the member gave", "city": "Home city", "state": "Home state, two letters",
        "signup_date": "Day the member joined"}),
    "products": ("Synthetic catalog cycling the beauty taxonomy", {
        "product_id": "Key", "brand": "Brand on the label", "product_name": "Product kind", "category": "Department",
        "subcategory": "Shelf within the category", "unit_price": "List price in dollars", "is_organic": "Sold as organic",
        "rating": "Mean customer rating, 2.5 to 5"}),
    "stores": ("Synthetic stores", {
        "store_id": "Key", "store_name": "Name on the door", "city": "City", "state": "State, two letters", "zip_code": "Postal code",
        "square_footage": "Floor area in square feet", "store_type": "Flagship, Standard or Express",
        "opening_date": "First day of trading", "manager_name": "Who runs the store"}),
    "orders": ("Synthetic order headers; totals are not revenue", {
        "order_id": "Key", "customer_id": "Member who ordered", "store_id": "Selling store; NULL for online orders",
        "order_date": "Day of the order", "channel": "online or in-store", "payment_method": "How it was paid",
        "total_amount": "Order total in dollars before the order discount", "discount_amount": "Order discount in dollars"}),
    "order_items": ("Synthetic order lines; revenue is price x quantity x (1 - discount)", {
        "order_item_id": "order_id x 10 + line", "order_id": "Order of the line", "product_id": "Product sold",
        "quantity": "Units sold", "unit_price": "Price of one unit in dollars", "discount_pct": "Discount as a fraction, 0 to 1"}),
    "inventory": ("Synthetic stock per store and product", {
        "store_id": "Store; key with product_id", "product_id": "Product; key with store_id", "quantity_on_hand": "Units on the shelf",
        "reorder_point": "Units at which to order more", "last_restocked_date": "Day of the last delivery",
        "needs_reorder": "quantity_on_hand <= reorder_point"}),
}


def build_retail_data(spark: SparkSession, customer_ids, product_ids, store_ids, order_ids,
                      namespace: str = "lustra_retail", as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """Generate the six tables in dependency order, publish each with descriptions, profile the
    published tables, and return one ``(table_name, row_count)`` row per table."""
    published = {}

    def put(name, df):
        comment, cols = DESCRIPTIONS[name]
        published[name] = publish_table(spark, df, f"{namespace}.{name}", comment, cols, root=root)
        return published[name]

    customers = put("customers", gen.gen_customers(customer_ids))
    products = put("products", gen.gen_products(product_ids))
    stores = put("stores", gen.gen_stores(store_ids))
    orders = put("orders", gen.gen_orders(order_ids, customers.select("customer_id"), stores.select("store_id")))
    items = put("order_items", gen.gen_order_items(orders.select("order_id"), products.select("product_id", "unit_price")))
    stock = put("inventory", gen.gen_inventory(stores.select("store_id", "store_type"), products.select("product_id"), as_of=as_of))
    undated = F.lit(None).cast("timestamp_ntz")  # generated rows have one version each
    profiles = {
        "profile_customers": prof.profile_customers(customers.withColumn("updated_at", undated)),
        "profile_products": prof.profile_products(products),
        "profile_stores": prof.profile_stores(stores),
        "profile_orders": prof.profile_orders(orders.withColumn("loaded_at", undated)),
        "profile_order_items": prof.profile_order_items(items, products),
        "profile_inventory": prof.profile_inventory(stock.withColumn("counted_at", undated), stores),
    }
    for name, df in profiles.items():
        publish_table(spark, df, f"{namespace}.{name}", f"Distribution profile: {name}", root=root)
    return table_row_counts(published)


RETAIL_DATA_BUILD_SQL = f"""
SELECT 'customers' AS table_name, COUNT(DISTINCT customer_id) AS row_count FROM shoppers
UNION ALL SELECT 'products', COUNT(DISTINCT product_id) FROM products
UNION ALL SELECT 'stores', COUNT(DISTINCT store_id) FROM stores
UNION ALL SELECT 'orders', COUNT(DISTINCT order_id) FROM purchases
UNION ALL SELECT 'order_items', COUNT(*) FROM ({_order_items_sql()})
UNION ALL SELECT 'inventory', COUNT(*) FROM ({_inventory_sql(stores='gs', products='gp').replace(
    'WITH pairs AS', f'WITH gs AS ({_stores_sql()}), gp AS ({_products_sql()}), pairs AS')})
"""


def retail_data_build(spark: SparkSession, folder: str) -> DataFrame:
    """Generate, publish and profile the six retail tables for the folder's ids; row counts."""
    f = Feeds(spark, folder)
    return build_retail_data(
        spark, f.shoppers.select("customer_id"), f.products.select("product_id"),
        f.stores.select("store_id"), f.purchases.select("order_id"),
    )
