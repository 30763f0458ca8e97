"""Streaming jobs on small landing folders built by the tests."""

import datetime as dt
import json

import pytest

from lustra.sources.feeds import SCHEMAS
from lustra.streaming import conversations as conv_streams
from lustra.streaming import retail as retail_streams

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)


def _land(spark, folder, name, batches):
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def test_late_lines_are_counted_not_added(spark, tmp_path):
    purchases = spark.createDataFrame(
        [(1, 7, "online", None, dt.date(2024, 5, 1), "Cash", 1.0, 0.0, T0)], SCHEMAS["purchases"])

    def line(item, ts):
        return (item, 1, 5, 2, 10.0, 0.0, ts)

    landing = str(tmp_path / "lines")
    cutoff = dt.datetime(2024, 5, 5)
    _land(spark, landing, "purchase_lines", [
        [line(11, cutoff - dt.timedelta(seconds=1)), line(12, T0)],
        [line(12, T0), line(13, cutoff)],
    ])
    got = retail_streams.daily_revenue_late_cutoff(spark, landing, purchases, str(tmp_path / "s")).collect()
    assert [(r.order_date, r.revenue, r.counted_lines, r.late_lines) for r in got] == [(dt.date(2024, 5, 1), 40.0, 2, 1)]


def test_lines_that_land_days_behind_the_stream_still_count(spark, tmp_path):
    day = dt.timedelta(days=1)
    purchases = spark.createDataFrame(
        [(1, 7, "online", None, dt.date(2024, 5, 1), "Cash", 1.0, 0.0, T0)], SCHEMAS["purchases"])
    products = spark.createDataFrame([(5, "b", "n", "Skincare", "s", 1.0, True, 4.0)], SCHEMAS["products"])

    def line(item, ts, discount=0.0):
        return (item, 1, 5, 1, 10.0, discount, ts)

    landing, state = str(tmp_path / "lines"), str(tmp_path / "s")
    files = [[line(11, T0 + 9 * day)], [line(12, T0 + 9 * day)], [line(13, T0 + 8 * day)], [line(14, T0 + 4 * day)]]
    _land(spark, landing, "purchase_lines", files)
    for more, revenue, lines in (([], 40.0, 4), ([line(11, T0 + 9 * day), line(15, T0, 0.125)], 48.75, 5)):
        if more:
            _land(spark, landing, "purchase_lines", [more])
        total = retail_streams.category_revenue_stream(spark, landing, products, state, max_files_per_trigger=1)
        assert [(r.category, r.total_revenue) for r in total.collect()] == [("Skincare", revenue)]
        daily = retail_streams.daily_revenue_late_cutoff(spark, landing, purchases, state, max_files_per_trigger=1).collect()
        assert [r.counted_lines + r.late_lines for r in daily] == [lines]


def test_final_answer_stream_takes_highest_turn_in_any_arrival_order(spark, tmp_path):
    # Chat items below are made up for the test.

    def item(c, t, text):
        return (c, t, '{"type": "message", "role": "assistant", "content": "%s"}' % text, T0)

    landing = str(tmp_path / "items")
    _land(spark, landing, "chat_items", [
        [item(1, 5, "late answer"), (2, 0, None, T0)],
        [item(1, 2, "early answer"), item(1, 5, "late answer"), (1, 6, '{"role": "user", "content": "ok"}', T0)],
    ])
    got = {r.conv_id: (r.answer, r.has_answer) for r in conv_streams.final_answer_stream(spark, landing, str(tmp_path / "s")).collect()}
    assert got == {1: ("late answer", True), 2: ("No final answer.", False)}
