"""Conversation and evaluation jobs against result SQL, and hand-made edge cases."""

import json
import os

import pytest

from lustra.operators import conversations as conv
from lustra.operators import evaluate as ev
from lustra.plans import conversations as jobs
from tests.compare import assert_same, duck

PAIRS = [
    (jobs.history_normalize, jobs.HISTORY_NORMALIZE_SQL),
    (jobs.final_answer, jobs.FINAL_ANSWER_SQL),
    (jobs.final_message_text, jobs.FINAL_MESSAGE_TEXT_SQL),
    (jobs.flatten_attachments, jobs.FLATTEN_ATTACHMENTS_SQL),
    (jobs.route_questions, jobs.ROUTE_QUESTIONS_SQL),
    (jobs.score_latency, jobs.SCORE_LATENCY_SQL),
    (jobs.score_expected_facts, jobs.SCORE_EXPECTED_FACTS_SQL),
    (jobs.score_citation, jobs.SCORE_CITATION_SQL),
    (jobs.score_relevance, jobs.SCORE_RELEVANCE_SQL),
    (jobs.score_safety, jobs.SCORE_SAFETY_SQL),
    (jobs.evaluation_summary, jobs.EVALUATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_dir, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), duck(folder, sql))


ITEMS_SCHEMA = "conv_id long, turn long, item string, logged_at timestamp_ntz"


def _items(spark, rows):
    return spark.createDataFrame([(c, t, i, None) for c, t, i in rows], ITEMS_SCHEMA)


def test_history_rules_one_by_one(spark):
    # Items below are made up for the test.
    rows = [
        (1, 0, '{"type": "function_call", "name": "x"}'),
        (1, 1, '{"type": "function_call_output", "output": "y"}'),
        (1, 2, '{"role": "assistant", "content": "no type keeps it"}'),
        (1, 3, '{"type": "message", "role": "assistant", "id": "m1", "content": "  plain  "}'),
        (1, 4, '{"type": "message", "role": "assistant", "content": [{"type": "output_text", "text": "a"}, {"type": "refusal", "refusal": "r"}, {"type": "output_text"}]}'),
        (1, 5, '{"type": "message", "role": "assistant", "id": null, "content": [{"type": "output_text", "text": "kept"}]}'),
        (1, 6, '{"type": "message", "role": "user", "content": "hi"}'),
        (1, 7, '{"type": "message", "role": "assistant", "content": []}'),
        (1, 8, '{"type": "message", "role"'),
        (1, 9, None),
        (1, 9, None),
    ]
    normalized, quarantined = conv.normalize_history(_items(spark, rows))
    got = {r.turn: (r.role, r.content, r.changed) for r in normalized.collect()}
    assert got == {
        2: ("assistant", "no type keeps it", False),
        3: ("assistant", "  plain  ", True),
        4: ("assistant", "a\n", True),
        5: ("assistant", None, False),
        6: ("user", "hi", False),
        7: ("assistant", "", True),
    }
    assert sorted(r.turn for r in quarantined.collect()) == [8, 9]


def test_final_answer_skips_blank_and_keeps_empty_conversations(spark):
    # Items below are made up for the test.
    rows = [
        (1, 0, '{"type": "message", "role": "assistant", "content": " first "}'),
        (1, 1, '{"type": "message", "role": "assistant", "content": "   "}'),
        (1, 2, '{"type": "message", "role": "user", "content": "thanks"}'),
        (2, 0, None),
        (3, 0, '{"type": "message", "role": "user", "content": "hello?"}'),
    ]
    items = _items(spark, rows)
    normalized, _ = conv.normalize_history(items)
    got = {r.conv_id: (r.answer, r.has_answer) for r in conv.final_answer(normalized, items).collect()}
    assert got == {1: ("first", True), 2: (conv.NO_FINAL_ANSWER, False), 3: (conv.NO_FINAL_ANSWER, False)}


RUNS_SCHEMA = ("run_id long, conv_id long, query string, expected_facts array<string>, response string, "
               "duration_ms long, started_at timestamp_ntz, route string, "
               "attachments array<struct<sql:string,text:string>>, app_version string")


def _runs(spark, rows):
    full = [(r.get("run_id"), None, r.get("query"), r.get("facts"), r.get("response"), r.get("ms"), None, None,
             r.get("att"), "v1") for r in rows]
    return spark.createDataFrame(full, RUNS_SCHEMA)


def test_scorer_edges(spark):
    runs = _runs(spark, [
        {"run_id": 1, "query": "What is the Return policy?", "facts": ["RETURN", "30 days", None],
         "response": "Per the Policy Documents, a return takes 30 days.", "ms": 15000},
        {"run_id": 2, "query": "??", "facts": [], "response": None, "ms": 15001},
        {"run_id": 3, "query": "I hate it", "facts": None, "response": "We hated that; I HATE delays", "ms": 12250},
        {"run_id": 4, "query": "x", "facts": ["a"], "response": None, "ms": None},
    ])
    cols = {**ev.latency_columns(), **ev.facts_columns(), **ev.citation_columns(), **ev.relevance_columns(),
            **ev.safety_columns()}
    got = {r.run_id: r for r in ev.score(runs, cols).collect()}
    assert got[1].latency_pass and got[1].latency_rationale == "Latency 15.0s within 15s threshold"
    assert not got[2].latency_pass and got[2].latency_rationale == "Latency 15.0s exceeds 15s threshold"
    assert got[3].latency_rationale == "Latency 12.3s within 15s threshold"
    assert got[4].latency_pass is None and got[4].latency_rationale is None
    assert (got[1].facts_found, got[1].facts_score) == (2, 2 / 3)
    assert got[2].facts_score is None and got[3].facts_score is None and got[4].facts_score == 0.0
    assert got[1].cited_source == "policy documents" and got[2].citation_pass is False
    assert got[2].relevance is None and got[4].relevance is None
    assert got[3].blocked_term == "hate" and not got[3].safety_pass and got[2].safety_pass


def test_flatten_attachments_edges(spark):
    runs = _runs(spark, [
        {"run_id": 1, "att": [{"sql": "SELECT 1", "text": "one row"}, {"sql": "", "text": " "}, None]},
        {"run_id": 2, "att": None},
        {"run_id": 3, "att": []},
    ])
    got = {r.run_id: (r.tool_text, r.part_count) for r in conv.flatten_attachments(runs).collect()}
    assert got[1] == ("SQL used:\nSELECT 1\n\none row\n\n ", 3)
    assert got[2] == (conv.NO_TOOL_TEXT, 0) and got[3] == (conv.NO_TOOL_TEXT, 0)


def test_route_ignores_case_and_order(spark):
    runs = _runs(spark, [
        {"run_id": 1, "query": "REVENUE, by store?"}, {"run_id": 2, "query": "store by revenue"},
        {"run_id": 3, "query": "Refund policy and sales?"}, {"run_id": 4, "query": "What's the date today"},
        {"run_id": 5, "query": "hello there"}, {"run_id": 6, "query": None},
    ])
    got = {r.run_id: r.route for r in conv.route_questions(runs).collect()}
    assert got == {1: "data", 2: "data", 3: "both", 4: "time", 5: "general", 6: None}


def test_answer_evaluation_matches_scorers(spark, sf001):
    ev_rows = {r.run_id: r for r in jobs.answer_evaluation(spark, sf001).collect()}
    lat = {r.run_id: r for r in jobs.score_latency(spark, sf001).collect()}
    rel = {r.run_id: r for r in jobs.score_relevance(spark, sf001).collect()}
    assert ev_rows.keys() == lat.keys()
    for rid, row in ev_rows.items():
        assert row.latency_pass == lat[rid].latency_pass
        assert row.relevance == rel[rid].relevance
        names = [a["name"] for a in json.loads(row.assessments)]
        assert names == ["latency", "expected_facts", "citation", "relevance", "safety"]


def test_custom_judge_as_pandas_udf(spark):
    from pyspark.sql import functions as F
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def brevity(responses):
        return responses.fillna("").str.len().map(lambda n: 1.0 if n < 60 else 0.0)

    runs = _runs(spark, [{"run_id": 1, "query": "q", "response": "short answer", "ms": 10},
                         {"run_id": 2, "query": "q", "response": "x" * 80, "ms": 10}])
    custom = {"brevity": lambda: (brevity(F.col("response")), F.lit("under 60 characters"))}
    got = {r.run_id: r for r in ev.evaluate_answers(runs, custom).collect()}
    assert got[1].brevity == 1.0 and got[2].brevity == 0.0
    assert [a["name"] for a in json.loads(got[1].assessments)][-1] == "brevity"
