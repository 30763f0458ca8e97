"""Questions of the conversation logs with their answers."""

import datetime as dt
import json

import pytest

from lustra.operators.conversations import question_log
from lustra.plans import conversations as jobs
from tests.compare import assert_same, duck

T0 = dt.datetime(2024, 5, 1, 8)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, sf001, odd_dir, scale):
    folder = odd_dir if scale == "odd" else sf001
    assert_same(jobs.question_log(spark, folder), duck(folder, jobs.QUESTION_LOG_SQL))


def test_questions_take_what_follows_them(spark):
    # A made-up conversation.
    items = [
        {"role": "assistant", "content": "Welcome"},
        {"role": "user", "content": [{"text": " Is it"}, {"image": 1}, {"text": "open? "}]},
        {"type": "function_call", "name": "clock"}, {"type": "function_call", "name": "clock"},
        {"role": "assistant", "content": "Yes"}, {"role": "assistant", "content": "  "},
        {"role": "user", "content": ""}, None, {"role": "user", "content": "Hello?"},
    ]
    rows = [(1, t, json.dumps(item) if item else item, T0 + dt.timedelta(seconds=1.5 * t)) for t, item in enumerate(items)]
    log = spark.createDataFrame(rows + rows, "conv_id long, turn long, item string, logged_at timestamp_ntz")
    for span in (2, 10_000):
        got = sorted(map(tuple, question_log(log, span).drop("asked_at").collect()))
        assert got == [(1, 1, "Is it\nopen?", "Yes", 4.5, ["clock", "clock"]), (1, 6, None, None, None, []), (1, 8, "Hello?", None, None, [])]
