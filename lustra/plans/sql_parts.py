"""Shared pieces of the result SQL (DuckDB dialect) that state what the jobs return."""

from lustra.functions.text import WHITE_SPACE

# Exact line revenue, the same decimal arithmetic as the Spark jobs.
REVENUE = (
    "CAST(unit_price AS DECIMAL(18,2)) * quantity * "
    "(CAST(1 AS DECIMAL(1,0)) - CAST(discount_pct AS DECIMAL(5,2)))"
)


def strip_sql(expr: str) -> str:
    """Remove leading and trailing Unicode white space."""
    return f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def label_sql(expr: str) -> str:
    return f"lower({strip_sql(expr)})"


def round_sql(expr: str, places: int) -> str:
    scale = float(10 ** places)
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale})"


CUR_LINES = "cur_lines AS (SELECT DISTINCT ON (order_item_id) * FROM purchase_lines)"
REV_LINES = f"rev_lines AS (SELECT *, {REVENUE} AS rev FROM cur_lines)"
CUR_PURCHASES = (
    "cur_purchases AS (SELECT * REPLACE (" + label_sql("channel") + " AS channel) FROM purchases "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)"
)
CUR_SHOPPERS = (
    "cur_shoppers AS (SELECT * FROM shoppers "
    "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)"
)
CUR_STOCK = (
    "cur_stock AS (SELECT * FROM stock_levels "
    "QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY counted_at DESC) = 1)"
)
CUR_FILES = (
    "cur_files AS (SELECT * FROM (SELECT * FROM doc_files "
    "QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1) WHERE NOT is_deleted)"
)
SALES = f"{CUR_LINES}, {REV_LINES}, {CUR_PURCHASES}"
