"""Reports for and about the assistant, against their result SQL on regular and dirty feeds."""

import pytest

from lustra.operators import conversations as conv
from lustra.plans import answers, conversations, dictionary, documents
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (answers.benchmark_answers, answers.BENCHMARK_ANSWERS_SQL),
    (dictionary.column_dictionary, dictionary.COLUMN_DICTIONARY_SQL),
    (conversations.handoff_trace, conversations.HANDOFF_TRACE_SQL),
    (documents.retrieval_evaluation, documents.RETRIEVAL_EVALUATION_SQL),
], ids=["benchmark_answers", "column_dictionary", "handoff_trace", "retrieval_evaluation"])
def test_matches_result_sql(spark, sf001, odd_dir, job, sql, scale):
    folder = odd_dir if scale == "odd" else sf001
    assert_same(job(spark, folder), duck(folder, sql))


def test_long_conversations_are_traced_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(conv, "TURNS_PER_BLOCK", 2)
    # A made-up conversation: one question, then calls that return late, twice or never.
    items = [
        (1, 0, '{"role": "user", "content": "How are sales?"}'), (1, 3, '{"type": "function_call", "name": "data", "call_id": "a"}'),
        (1, 5, '{"type": "function_call", "name": "docs"}'), (1, 6, '{"type": "function_call_output"}'),
        (1, 7, '{"type": "function_call_output", "call_id": "a"}'), (1, 9, '{"type": "function_call_output", "call_id": "a"}'),
        (1, 10, '{"role": "user", "content": ["a part"]}'), (1, 11, '{"type": "function_call", "name": "data", "call_id": "b"}'),
    ]
    df = spark.createDataFrame(items, "conv_id long, turn long, item string").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, turn) AS logged_at")
    got = [(r.turn, r.tool, r.question, r.wait_seconds) for r in conv.handoff_trace(df).orderBy("turn").collect()]
    assert got == [(3, "data", "How are sales?", 4.0), (5, "docs", "How are sales?", None), (11, "data", None, None)]
