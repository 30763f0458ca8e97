"""Tables: scan with projection and preview limit, row counts, and versioned publishing.

Publishing writes each version of a table to its own new folder below the warehouse and only
then points the catalog entry at it. A failed or interrupted write therefore never touches the
version readers see, and publishing the same rows twice gives the same table and comments.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_scan(df: DataFrame, columns: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """The table, optionally projected on ``columns`` and cut to a preview of ``limit`` rows."""
    out = df.select(*columns) if columns else df
    return out.limit(limit) if limit is not None else out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, computed by a single job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return ".".join(_quoted(part) for part in name.split("."))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    comment: str | None = None,
    column_comments: dict[str, str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write ``df`` as table ``name`` (``namespace.table``), replacing any earlier version.

    The namespace is created if absent. The rows go to a fresh version folder and get a catalog
    entry of their own, with the table comment and one comment per column, which then takes the
    name. Whatever fails, the earlier version stays readable.
    Returns the table as read back from the catalog.
    """
    if "." not in name:
        raise ValueError("name must be namespace.table")
    namespace, table = name.rsplit(".", 1)
    column_comments = column_comments or {}
    base = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    version = f"{base}/{namespace}.db/{table}/v-{uuid.uuid4().hex}"

    df.write.mode("errorifexists").parquet(version)

    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_ident(namespace)}")
    # The catalog entry is made anew, so columns and comments of an earlier version do not stay;
    # the rows of that version are external to the catalog and remain where they are.
    cols = ", ".join(
        f"{_quoted(f.name)} {f.dataType.simpleString()}"
        + (f" COMMENT {_quote(column_comments[f.name])}" if f.name in column_comments else "")
        for f in df.schema.fields
    )
    mark = uuid.uuid4().hex
    fresh, earlier = (_ident(f"{namespace}.{table}_{kind}_{mark}") for kind in ("new", "old"))
    spark.sql(f"CREATE TABLE {fresh} ({cols}) USING parquet LOCATION {_quote(version)}")
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {fresh} IS {_quote(comment)}")
    replaced = spark.catalog.tableExists(name)
    if replaced:
        spark.sql(f"ALTER TABLE {_ident(name)} RENAME TO {earlier}")
    try:
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {_ident(name)}")
    except Exception:
        if replaced:
            spark.sql(f"ALTER TABLE {earlier} RENAME TO {_ident(name)}")
        raise
    if replaced:
        spark.sql(f"DROP TABLE {earlier}")
    return spark.table(name)


def table_comments(spark: SparkSession, name: str) -> tuple[str | None, dict[str, str]]:
    """The table comment and the column comments of a published table."""
    desc = spark.catalog.getTable(name).description
    cols = {f.name: f.metadata.get("comment") for f in spark.table(name).schema.fields if f.metadata.get("comment")}
    return desc, cols
