"""The column dictionary: what every column of the retail feeds means and holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lustra.operators.metrics import COLUMN_SYNONYMS
from lustra.plans.generate import DESCRIPTIONS
from lustra.sources.feeds import RETAIL_FEEDS, SCHEMAS, Feeds

# Feeds hold the columns of the generated tables, and when each row was delivered.
_GENERATED = dict(zip(RETAIL_FEEDS, ["customers", "products", "stores", "orders", "order_items", "inventory"]))
_OF_FEEDS = {
    "updated_at": "When this version of the member was written; the latest is current",
    "loaded_at": "When the row reached the lake",
    "counted_at": "When the shelf was counted; the latest count is current",
    "order_item_id": "Order line; rows with the same id are copies",
}
LABELS = [
    "loyalty_tier", "preferred_channel", "skin_type", "state", "brand", "category", "subcategory", "store_type",
    "channel", "payment_method",
]
TOP = 5
#: Values that one task counts, about: it keeps every different one of them in memory.
VALUES_PER_TASK = 2_000_000


def column_descriptions(table: str) -> dict[str, str]:
    """A description for every column of a retail feed."""
    known = DESCRIPTIONS[_GENERATED[table]][1] | _OF_FEEDS
    return {field.name: known[field.name] for field in SCHEMAS[table]}


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column of one table: rows, NULLs, different values and, for labels, the most frequent values.

    Values are counted by column within parts of the table, then the counts of all parts are added up,
    so one pass serves all columns. Larger tables have more parts, not larger ones.
    """
    parts = df.count() * len(df.columns) // VALUES_PER_TASK + 1
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    # Runs of 16,384 rows stay together: neighbours have values in common.
    run = F.shiftright(F.monotonically_increasing_id(), 14)
    dealt = df.withColumn("_part", F.pmod(run, F.lit(parts)).cast("int")).repartitionById(parts, "_part")
    counted = dealt.select("_part", F.inline(values)).groupBy("_part", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counted.repartition(parts, "column_name", "value").groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    fill = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"))
    usual = Window.partitionBy("column_name").orderBy(F.desc("n"), "value")
    top = (
        counts.filter(F.col("column_name").isin(LABELS) & F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(usual)).filter(F.col("rank") <= TOP)
        .groupBy("column_name").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "value"))), lambda v: v["value"]).alias("top_values"))
    )
    described = column_descriptions(table)
    columns = df.sparkSession.createDataFrame(
        [(table, f.name, f.dataType.simpleString(), described[f.name], [s for s, c in COLUMN_SYNONYMS.items() if c == f.name],
          f.name in LABELS) for f in df.schema],
        "table_name string, column_name string, data_type string, description string, synonyms array<string>, label boolean")
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")}
    return columns.join(fill, "column_name", "left").join(top, "column_name", "left").select(
        "table_name", "column_name", "data_type", "description", *count.values(), "synonyms",
        F.when(F.col("label"), F.coalesce("top_values", F.array().cast("array<string>"))).alias("top_values"))


def column_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Type, meaning, synonyms, fill and usual values of every column of the six retail feeds."""
    f = Feeds(spark, folder)
    return reduce(DataFrame.unionByName, [column_profile(f.read(t), t) for t in RETAIL_FEEDS])


def _column_sql(table: str, field) -> str:
    c = field.name
    top = (f"(SELECT list(v ORDER BY n DESC, v) FROM (SELECT {c} AS v, COUNT(*) AS n FROM {table} WHERE {c} IS NOT NULL "
           f"GROUP BY 1 ORDER BY n DESC, v LIMIT {TOP}))") if c in LABELS else "CAST(NULL AS VARCHAR[])"
    synonyms = ", ".join(f"'{s}'" for s, col in COLUMN_SYNONYMS.items() if col == c)
    description = column_descriptions(table)[c].replace("'", "''")
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{field.dataType.simpleString()}' AS data_type, "
            f"'{description}' AS description, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count, "
            f"COUNT(DISTINCT {c}) AS distinct_count, CAST([{synonyms}] AS VARCHAR[]) AS synonyms, {top} AS top_values FROM {table}")


COLUMN_DICTIONARY_SQL = " UNION ALL ".join(_column_sql(t, field) for t in RETAIL_FEEDS for field in SCHEMAS[t])
