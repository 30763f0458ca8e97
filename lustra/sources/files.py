"""File sources: a manifest of a folder without reading contents, and byte-exact ingestion.

Spark's file sources skip zero-length files (a zero-length file has no split to read), so folders
are listed by tasks, level by level, which reads only metadata; ingestion reads bytes with the
``binaryFile`` source and adds the listed empty files with empty content.
"""

from __future__ import annotations

import fnmatch
import re

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.session import materialize

ENTRIES = 10_000


def _file_system(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``root`` and its path there. Local paths are taken as they are written."""
    local = re.sub(r"^file:(//(?=/))?", "", root)
    found, path = (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(root)
    return found, path.rstrip("/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` (below ``root``) and ``size_bytes`` of every file below ``root``. One task lists a folder."""
    def entries(batches):
        system, base = _file_system(root)
        for folder in (f for pdf in batches for f in pdf["path"]):
            found = system.get_file_info(fs.FileSelector(base + folder))
            for i in range(0, len(found), ENTRIES):
                some = found[i:i + ENTRIES]
                yield pd.DataFrame({"path": [f"{folder}/{e.base_name}" for e in some], "is_folder": [e.type == fs.FileType.Directory for e in some],
                                    "size_bytes": [e.size or 0 for e in some]})

    folders, files = spark.createDataFrame([("",)], "path string"), None
    while files is None or not folders.isEmpty():
        level = materialize(folders.repartition("path").mapInPandas(entries, "path string, is_folder boolean, size_bytes long"), "listing")
        folders = level.where("is_folder").select("path")
        listed = level.where("NOT is_folder").select("path", "size_bytes")
        files = listed if files is None else files.unionByName(listed)
    return files


def _matching(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    # A pattern of the shell as a regular expression, in the form that Java knows too.
    name = fnmatch.translate(pattern).replace(r"\Z", r"\z")
    return list_files(spark, root).where(F.element_at(F.split("path", "/"), -1).rlike("^" + name))


def file_manifest(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """One row per file below ``root`` whose name matches ``pattern``: ``path`` (below root),
    ``size_bytes`` and ``file_count``; the contents are never opened."""
    found = _matching(spark, root, pattern)
    return found.crossJoin(F.broadcast(found.agg(F.count(F.lit(1)).alias("file_count"))))


def file_ingest(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """One row per file below ``root`` whose name matches ``pattern`` (case-sensitive, on the
    last path segment): ``path`` (below root), ``file_name`` and the exact ``content`` bytes."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    base = folder.getFileSystem(conf).makeQualified(folder).toString().rstrip("/")
    read = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select(F.expr(f"substring(path, {len(base) + 1})").alias("path"), "content")
    )
    empties = _matching(spark, root, pattern).where("size_bytes = 0").select("path", F.lit(b"").cast("binary").alias("content"))
    both = read.unionByName(empties)
    return both.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
