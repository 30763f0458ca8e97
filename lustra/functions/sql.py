"""SQL scalar functions registered in the session, callable by name from SQL and DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.operators.current import current_purchases


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Create (or replace) a temporary SQL function; Catalyst inlines its body into plans."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_add_amounts(spark: SparkSession) -> None:
    """``add_amounts(a, b)``: the sum of two amounts, NULL when either is NULL."""
    register_sql_function(spark, "add_amounts", "a DOUBLE, b DOUBLE", "DOUBLE", "a + b")


def add_amounts_gross(spark: SparkSession, purchases: DataFrame) -> DataFrame:
    """Per current order: ``gross_amount = add_amounts(total_amount, discount_amount)``."""
    register_add_amounts(spark)
    return current_purchases(purchases).select(
        "order_id", F.expr("add_amounts(total_amount, discount_amount)").alias("gross_amount")
    )
