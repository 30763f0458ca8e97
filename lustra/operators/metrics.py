"""Ad-hoc metrics over the wide sales and stock views: a named measure (or a synonym of one),
grouped, filtered and limited as asked. It is a small, fixed vocabulary of measures compiled to
one aggregate, not a language parser.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.functions.money import EXACT_TYPE, exact_mean, total
from lustra.operators.retail import inventory_enriched, sales_enriched

# Measures of the sales view; each is an aggregate over sales_enriched rows.
SALES_MEASURES = {
    "revenue": lambda: total(F.col("revenue").cast(EXACT_TYPE)),
    "units": lambda: F.sum("quantity").cast("bigint"),
    "orders": lambda: F.count_distinct("order_id"),
    "lines": lambda: F.count(F.lit(1)),
    "customers": lambda: F.count_distinct("customer_id"),
    "avg_order_value": lambda: F.try_divide(total(F.col("revenue").cast(EXACT_TYPE)),
                                            F.count_distinct("order_id").cast("double")),
    "discount_rate": lambda: F.avg("discount_pct"),
}
# Measures of whole orders, which count once however many lines of an order are in a group.
ORDER_MEASURES = {
    "order_total": lambda: total(F.col("total_amount").cast(EXACT_TYPE)),
    "avg_order_total": lambda: exact_mean("total_amount"),
}
# Measures of the stock view.
STOCK_MEASURES = {
    "stock": lambda: F.sum("quantity_on_hand").cast("bigint"),
    "sku_count": lambda: F.count(F.lit(1)),
    "reorder_count": lambda: F.count_if(F.coalesce(F.col("needs_reorder"), F.lit(False))),
    "avg_stock": lambda: F.avg("quantity_on_hand"),
}
# Words people use for the measures.
SYNONYMS = {
    "sales": "revenue", "net revenue": "revenue", "line revenue": "revenue", "units sold": "units",
    "order count": "orders", "number of orders": "orders", "buyers": "customers",
    "aov": "avg_order_value", "average order value": "avg_order_value",
    "discount percentage": "discount_rate", "average order total": "avg_order_total",
    "inventory": "stock", "inventory level": "stock", "stock level": "stock",
    "skus": "sku_count", "reorders": "reorder_count",
}

# Words people use for columns to group or filter by.
COLUMN_SYNONYMS = {
    "order total": "total_amount", "store size": "square_footage", "stock": "quantity_on_hand",
    "inventory level": "quantity_on_hand", "stock level": "quantity_on_hand",
    "discount rate": "discount_pct", "discount percentage": "discount_pct",
}


@dataclass
class MetricRequest:
    """``filters`` maps a column to a value, a list of values, or a range ``(low, high)`` that
    includes ``low`` and not ``high``."""

    measures: list[str]
    by: list[str] = field(default_factory=list)
    filters: dict[str, object] = field(default_factory=dict)
    top: int | None = None
    view: str = "sales"


def sales_view(lines, purchases, products, shoppers, stores) -> DataFrame:
    """The sales view with every column that a request can name."""
    return sales_enriched(lines, purchases, products, shoppers, stores, ("total_amount",), ("square_footage",))


def stock_view(stock, stores, products) -> DataFrame:
    """The stock view with every column that a request can name."""
    return inventory_enriched(stock, stores, products, ("square_footage",))


def resolve(name: str) -> str:
    key = name.strip().lower()
    return SYNONYMS.get(key, key).replace(" ", "_")


def column(name: str) -> str:
    """The column that ``name``, or a synonym of it, stands for."""
    return COLUMN_SYNONYMS.get(name.strip().lower(), name)


def _filter(col: str, value) -> Column:
    if isinstance(value, tuple):
        low, high = value
        return (F.col(col) >= low) & (F.col(col) < high)
    if isinstance(value, (list, set)):
        return F.col(col).isin(*value)
    return F.col(col) == F.lit(value)


def metric_query(view: DataFrame, request: MetricRequest) -> DataFrame:
    """Filter, group and aggregate ``view`` as the request asks; ordered by the first measure."""
    catalog = SALES_MEASURES | ORDER_MEASURES if request.view == "sales" else STOCK_MEASURES
    names = [resolve(m) for m in request.measures]
    unknown = [n for n in names if n not in catalog]
    if unknown:
        raise ValueError(f"unknown measures {unknown}; known: {sorted(catalog)} and {sorted(SYNONYMS)}")
    df = view
    for col, value in request.filters.items():
        df = df.filter(_filter(column(col), value))
    by = [column(c) for c in request.by]
    of_orders = [n for n in names if catalog is not STOCK_MEASURES and n in ORDER_MEASURES]
    of_rows = [n for n in names if n not in of_orders]
    parts = [df.groupBy(*by).agg(*[catalog[n]().alias(n) for n in of_rows])] if of_rows else []
    if of_orders:
        orders = df.select(*dict.fromkeys([*by, "order_id", "total_amount"])).distinct()
        parts.append(orders.groupBy(*by).agg(*[catalog[n]().alias(n) for n in of_orders]))
    out = parts[0]
    if len(parts) == 2:
        both = out.unionByName(parts[1], allowMissingColumns=True)
        out = both.groupBy(*by).agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    out = out.select(*by, *names).orderBy(F.desc_nulls_last(names[0]), *by)
    return out.limit(request.top) if request.top else out
