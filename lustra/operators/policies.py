"""Contradictions between policy documents: sentences that differ in their numbers alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lustra.functions.text import WHITE_SPACE, tokens

NUMBER = "^[0-9]+$"


def statements(parsed: DataFrame) -> DataFrame:
    """Every sentence with a number: its words, with ``#`` for each number, and the numbers.

    ``parsed`` holds text elements in ``element_text``; its other columns stay. Sentences of numbers
    alone are left out.
    """
    sentence = F.explode(F.split("element_text", f"(?<=[.!?])[{WHITE_SPACE}]+"))
    words = parsed.filter("element_text IS NOT NULL").withColumn("_sentence", sentence).withColumn("_words", tokens("_sentence"))
    numbers = F.filter("_words", lambda w: w.rlike(NUMBER))
    return (
        words.withColumn("_numbers", numbers).filter("size(_numbers) > 0 AND size(_numbers) < size(_words)")
        .withColumn("statement", F.array_join(F.transform("_words", lambda w: F.when(w.rlike(NUMBER), "#").otherwise(w)), " "))
        .withColumn("numbers", F.array_join("_numbers", " "))
        .drop("element_text", "_sentence", "_words", "_numbers")
    )


def policy_conflicts(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Statements that occur with different numbers, one row for each version of the numbers.

    ``parsed`` holds the elements of ``files``, the current files by ``path``. A statement is counted
    per file before anything is joined or shuffled, however often a template repeats it.
    """
    per_file = statements(parsed.select("path", "element_text")).groupBy("statement", "numbers", "path").agg(
        F.count(F.lit(1)).alias("sentences")).join(files.select("path", "modification_time"), "path")
    # Files changed at the same time are reduced to the first of them by path.
    per_time = per_file.groupBy("statement", "numbers", "modification_time").agg(
        F.sum("sentences").alias("sentences"), F.count(F.lit(1)).alias("files"), F.min("path").alias("path"))
    versions = per_time.groupBy("statement", "numbers").agg(
        F.sum("sentences").alias("sentences"), F.sum("files").alias("files"),
        F.max_by("path", "modification_time").alias("latest_file"), F.max("modification_time").alias("latest_change"))
    same = Window.partitionBy("statement")
    return versions.withColumn("_differs", F.min("numbers").over(same) != F.max("numbers").over(same)).filter("_differs").drop("_differs")
