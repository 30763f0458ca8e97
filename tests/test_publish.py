"""Publishing and file sources."""

import os

import pytest
from pyspark.sql import functions as F
from lustra.plans import publish
from lustra.sources import files
from lustra.sources.catalog import publish_table, table_comments
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_publish_counts(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert_same(publish.retail_feed_publish(spark, folder), duck(folder, publish.RETAIL_FEED_PUBLISH_SQL))


def test_clean_tables_have_unique_keys(spark, sf001):
    publish.retail_feed_publish(spark, sf001)
    for table, key in [("purchases", "order_id"), ("purchase_lines", "order_item_id"), ("shoppers", "customer_id")]:
        df = spark.table(f"lustra_clean.{table}")
        assert df.filter(df[key].isNull()).count() == 0
        assert df.select(key).distinct().count() == df.count()
    reasons = {r.reason for r in spark.table("lustra_clean.quarantine").select("reason").distinct().collect()}
    assert reasons <= {"bad_channel", "unknown_order", "unknown_product", "negative_stock", "unknown_store"}


def test_publishing_again_replaces_columns_and_comments(spark):
    name = "lustra_test.replaced"
    publish_table(spark, spark.createDataFrame([(1,)], "id long"), name, "first", {"id": "a number"})
    found = publish_table(spark, spark.createDataFrame([(2, "x")], "k long, name string"), name, "second")
    assert found.columns == ["k", "name"] and [tuple(r) for r in found.collect()] == [(2, "x")]
    assert table_comments(spark, name) == ("second", {})


def test_file_sources_keep_empty_files_and_bytes(spark, tmp_path):
    root = tmp_path / "docs"
    (root / "a" / "b").mkdir(parents=True)
    (root / "a" / "one.txt").write_bytes(b"hello \xff")
    (root / "a" / "b" / "empty.txt").write_bytes(b"")
    (root / "a" / "b" / "two.md").write_bytes(b"# two")
    (root / "a" / "b" / "Upper.TXT").write_bytes(b"x")
    got = {r.path: (r.file_name, bytes(r.content)) for r in files.file_ingest(spark, str(root), "*.txt").collect()}
    assert got == {"/a/one.txt": ("one.txt", b"hello \xff"), "/a/b/empty.txt": ("empty.txt", b"")}
    man = {r.path: (r.size_bytes, r.file_count) for r in files.file_manifest(spark, str(root)).collect()}
    assert man == {"/a/one.txt": (7, 4), "/a/b/empty.txt": (0, 4), "/a/b/two.md": (5, 4), "/a/b/Upper.TXT": (1, 4)}


@pytest.mark.parametrize("step", ["CREATE TABLE", "_new_"])
def test_a_failed_replacement_leaves_the_earlier_table(spark, monkeypatch, step):
    publish_table(spark, spark.range(3), "lustra_test.kept", "first")
    real = type(spark).sql

    def failing(self, text, *args, **kwargs):
        if step in text and (step == "CREATE TABLE" or text.startswith("ALTER TABLE")):
            raise RuntimeError("made to fail")
        return real(self, text, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(type(spark), "sql", failing)
        with pytest.raises(RuntimeError, match="made to fail"):
            publish_table(spark, spark.range(9), "lustra_test.kept", "second")
    assert spark.table("lustra_test.kept").count() == 3
    after = publish_table(spark, spark.range(5).withColumn("a`b.c", F.lit(1)), "lustra_test.kept", "third")
    assert after.count() == 5 and after.columns == ["id", "a`b.c"] and table_comments(spark, "lustra_test.kept")[0] == "third"


def test_folders_are_listed_by_tasks(spark, tmp_path):
    for name in ("a b/c.txt", "a b/deep/%20.txt", "top.txt", "top.TXT", "line.txt\n"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * len(name))
    found = files.file_manifest(spark, f"file://{tmp_path}", "*.txt")
    assert {(r.path, r.size_bytes, r.file_count) for r in found.collect()} == {("/a b/c.txt", 9, 3), ("/a b/deep/%20.txt", 16, 3), ("/top.txt", 7, 3)}
    assert found.inputFiles()  # rows that tasks wrote, not a list that the driver made
