"""Small helpers for DataFrames whose columns are not known beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def same_columns(docs: DataFrame) -> list[F.Column]:
    """The columns of ``docs``, whatever characters their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]


def id_key(column: str = "doc_id") -> F.Column:
    """An id as text that joins match, nulls included."""
    return F.coalesce(F.concat(F.lit("+"), F.col(column).cast("string")), F.lit("-"))


def with_fields(df: DataFrame, columns: list[str], fields: str) -> T.StructType:
    """The types of ``columns`` of ``df`` followed by ``fields`` (a DDL string)."""
    return T.StructType([T.StructField(c, df.schema[c].dataType) for c in columns] + T.StructType.fromDDL(fields).fields)


def row_key(df: DataFrame, columns: list[str]) -> F.Column:
    """A digest of a row's ``columns``, nulls included: equal rows share it, others do not."""
    parts = [F.coalesce(F.concat(F.lit("+"), F.col(f"`{c}`").cast("string")), F.lit("-")) for c in columns]
    sized = [F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts]
    return F.unhex(F.substring(F.sha2(F.concat(*sized), 256), 1, 32))


def rows_named(docs: DataFrame, names: DataFrame) -> DataFrame:
    """One row of ``docs`` for each (id, text) of ``names``: an ``id_key`` and the xxhash64 of a text."""
    keys = [unused(docs, "_id_key"), unused(docs, "_text_key")]
    keyed = docs.withColumns({keys[0]: id_key(), keys[1]: F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))})
    wanted = names.select(F.col("id").alias(keys[0]), F.col("text").alias(keys[1]))
    return keyed.join(wanted, keys, "left_semi").dropDuplicates(keys).select(*same_columns(docs))
