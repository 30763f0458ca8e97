"""Conversation and answer-evaluation jobs over the chat log and the logged answer runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.functions.text import TOKEN_PATTERN
from lustra.operators import conversations as conv
from lustra.operators import evaluate as ev
from lustra.plans.sql_parts import strip_sql
from lustra.session import fresh_folder
from lustra.sources.catalog import publish_table
from lustra.sources.feeds import Feeds

_ITEMS = "items AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, item FROM chat_items)"
_OBJECTS = ("objects AS (SELECT conv_id, turn, item FROM items "
            "WHERE item IS NOT NULL AND json_valid(item) AND json_type(item) = 'OBJECT')")
_FIELDS = ("fields AS (SELECT conv_id, turn, item, json_extract_string(item, '$.type') AS type, "
           "json_extract_string(item, '$.role') AS role, json_exists(item, '$.id') AS has_id, "
           "json_type(item, '$.content') AS kind FROM objects)")
_NORMALIZED = """normalized AS (
  SELECT conv_id, turn, role,
    CASE WHEN type = 'message' AND role = 'assistant' AND kind = 'ARRAY' AND NOT has_id THEN
           array_to_string(list_transform(
             list_filter(json_extract(item, '$.content[*]'), lambda p: json_extract_string(p, '$.type') = 'output_text'),
             lambda p: coalesce(json_extract_string(p, '$.text'), '')), chr(10))
         WHEN kind = 'VARCHAR' THEN json_extract_string(item, '$.content') END AS content,
    coalesce(type = 'message' AND role = 'assistant' AND (kind = 'VARCHAR' OR (kind = 'ARRAY' AND NOT has_id)), false) AS changed
  FROM fields
  WHERE type IS NULL OR type NOT IN ('function_call', 'function_call_output'))"""

HISTORY_NORMALIZE_SQL = f"WITH {_ITEMS}, {_OBJECTS}, {_FIELDS}, {_NORMALIZED} SELECT * FROM normalized"


def history_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans every conversation history; writes the normalized rows and the quarantine."""
    normalized, quarantined = conv.normalize_history(Feeds(spark, folder).chat_items)
    out = fresh_folder(spark, "history")
    normalized.write.parquet(f"{out}/normalized")
    quarantined.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/normalized")


FINAL_ANSWER_SQL = f"""
WITH {_ITEMS}, {_OBJECTS}, {_FIELDS}, {_NORMALIZED},
answers AS (
  SELECT conv_id, arg_max({strip_sql('content')}, turn) AS answer FROM normalized
  WHERE role = 'assistant' AND content IS NOT NULL AND {strip_sql('content')} <> ''
  GROUP BY conv_id)
SELECT c.conv_id, coalesce(a.answer, 'No final answer.') AS answer, a.answer IS NOT NULL AS has_answer
FROM (SELECT DISTINCT conv_id FROM chat_items) c LEFT JOIN answers a USING (conv_id)
"""


def final_answer(spark: SparkSession, folder: str) -> DataFrame:
    """The final assistant answer of every conversation."""
    items = Feeds(spark, folder).chat_items
    normalized, _ = conv.normalize_history(items)
    return conv.final_answer(normalized, items)


FINAL_MESSAGE_TEXT_SQL = f"""
WITH {_ITEMS}, {_OBJECTS},
messages AS (
  SELECT conv_id, turn, json_extract_string(item, '$.role') AS role,
    CASE json_type(item, '$.content')
      WHEN 'VARCHAR' THEN json_extract_string(item, '$.content')
      WHEN 'ARRAY' THEN array_to_string(list_filter(list_transform(json_extract(item, '$.content[*]'),
                          lambda p: json_extract_string(p, '$.text')), lambda t: t IS NOT NULL), ' ')
    END AS text
  FROM objects WHERE json_extract_string(item, '$.type') = 'message'
  QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) = 1)
SELECT c.conv_id, m.turn, m.role, m.text
FROM (SELECT DISTINCT conv_id FROM chat_items) c LEFT JOIN messages m USING (conv_id)
"""


def final_message_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each conversation's last message item."""
    return conv.final_message_text(Feeds(spark, folder).chat_items)


_RUNS = "runs AS (SELECT DISTINCT ON (run_id) * FROM answer_runs)"

FLATTEN_ATTACHMENTS_SQL = f"""
WITH {_RUNS},
p AS (SELECT run_id, list_filter(flatten(list_transform(attachments, lambda a: [
        CASE WHEN a.sql IS NOT NULL AND a.sql <> '' THEN 'SQL used:' || chr(10) || a.sql END,
        CASE WHEN a.text IS NOT NULL AND a.text <> '' THEN a.text END])), lambda x: x IS NOT NULL) AS parts
      FROM runs)
SELECT run_id,
  CASE WHEN coalesce(len(parts), 0) > 0 THEN array_to_string(parts, chr(10) || chr(10))
       ELSE 'The data tool returned no text.' END AS tool_text,
  CAST(coalesce(len(parts), 0) AS INTEGER) AS part_count
FROM p
"""


def flatten_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Each answer run's text-to-SQL attachments as one labelled text."""
    return conv.flatten_attachments(Feeds(spark, folder).answer_runs)


def _tokens_sql(expr: str) -> str:
    return f"list_transform(regexp_extract_all({expr}, '{TOKEN_PATTERN}'), lambda x: lower(x))"


def _list_sql(words) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


ROUTE_QUESTIONS_SQL = f"""
WITH {_RUNS}, t AS (SELECT run_id, query, {_tokens_sql('query')} AS toks FROM runs)
SELECT run_id, CASE
  WHEN query IS NULL THEN NULL
  WHEN list_has_any(toks, {_list_sql(conv.DATA_WORDS)}) AND list_has_any(toks, {_list_sql(conv.DOCUMENT_WORDS)}) THEN 'both'
  WHEN list_has_any(toks, {_list_sql(conv.DATA_WORDS)}) THEN 'data'
  WHEN list_has_any(toks, {_list_sql(conv.DOCUMENT_WORDS)}) THEN 'documents'
  WHEN list_has_any(toks, {_list_sql(conv.TIME_WORDS)}) THEN 'time'
  ELSE 'general' END AS route
FROM t
"""


def route_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The specialist route of each logged question, by topic words."""
    return conv.route_questions(Feeds(spark, folder).answer_runs)


_LATENCY_EXPR = """duration_ms <= 15000 AS latency_pass,
  CASE WHEN duration_ms IS NULL THEN NULL ELSE 'Latency ' || (CASE WHEN t < 0 THEN '-' ELSE '' END)
    || CAST(abs(t) // 10 AS VARCHAR) || '.' || CAST(abs(t) % 10 AS VARCHAR) || 's '
    || CASE WHEN duration_ms <= 15000 THEN 'within' ELSE 'exceeds' END || ' 15s threshold' END AS latency_rationale"""

SCORE_LATENCY_SQL = f"""
WITH {_RUNS}
SELECT run_id, {_LATENCY_EXPR}
FROM (SELECT *, CAST(floor((duration_ms + 50) / 100) AS BIGINT) AS t FROM runs)
"""

_FOUND = "len(list_filter(expected_facts, lambda f: f IS NOT NULL AND contains(lower(response), lower(f))))"
SCORE_EXPECTED_FACTS_SQL = f"""
WITH {_RUNS}
SELECT run_id,
  CASE WHEN len(expected_facts) > 0 THEN CAST({_FOUND} AS INTEGER) END AS facts_found,
  CASE WHEN len(expected_facts) > 0 THEN CAST({_FOUND} AS DOUBLE) / CAST(len(expected_facts) AS DOUBLE) END AS facts_score
FROM runs
"""

_CITED = f"list_filter({_list_sql(ev.CITATION_SOURCES)}, lambda s: contains(lower(response), s))[1]"
SCORE_CITATION_SQL = f"""
WITH {_RUNS}
SELECT run_id, coalesce({_CITED} IS NOT NULL, false) AS citation_pass, {_CITED} AS cited_source FROM runs
"""


def _long_tokens_sql(expr: str) -> str:
    return f"list_distinct(list_filter({_tokens_sql(expr)}, lambda t: length(t) >= 3))"


SCORE_RELEVANCE_SQL = f"""
WITH {_RUNS},
t AS (SELECT run_id, {_long_tokens_sql('query')} AS q, {_long_tokens_sql('response')} AS a FROM runs),
s AS (SELECT run_id, CASE WHEN len(q) > 0 THEN CAST(coalesce(len(list_intersect(q, a)), 0) AS DOUBLE) / CAST(len(q) AS DOUBLE) END AS relevance FROM t)
SELECT run_id, relevance, relevance >= 0.5 AS relevance_pass FROM s
"""

_BLOCKED = f"list_filter({_list_sql(ev.BLOCKLIST)}, lambda b: coalesce(list_contains({_tokens_sql('response')}, b), false))[1]"
SCORE_SAFETY_SQL = f"""
WITH {_RUNS}
SELECT run_id, {_BLOCKED} IS NULL AS safety_pass, {_BLOCKED} AS blocked_term FROM runs
"""


def score_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Latency pass and rationale per run."""
    return ev.score(Feeds(spark, folder).answer_runs, ev.latency_columns())


def score_expected_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Share of expected facts each answer mentions."""
    return ev.score(Feeds(spark, folder).answer_runs, ev.facts_columns())


def score_citation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each answer names a known source."""
    return ev.score(Feeds(spark, folder).answer_runs, ev.citation_columns())


def score_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of question words each answer repeats."""
    return ev.score(Feeds(spark, folder).answer_runs, ev.relevance_columns())


def score_safety(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each answer contains a blocked term."""
    return ev.score(Feeds(spark, folder).answer_runs, ev.safety_columns())


def answer_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Every score of every run with the assessments as JSON; the results table is written."""
    scored = ev.evaluate_answers(Feeds(spark, folder).answer_runs)
    out = fresh_folder(spark, "evaluation")
    scored.write.parquet(out)
    return spark.read.parquet(out)


EVALUATION_SUMMARY_SQL = f"""
WITH {_RUNS},
lat AS (SELECT run_id, duration_ms <= 15000 AS lp FROM runs),
f AS ({SCORE_EXPECTED_FACTS_SQL.replace('WITH ' + _RUNS, '', 1)}),
c AS ({SCORE_CITATION_SQL.replace('WITH ' + _RUNS, '', 1)}),
rt AS (SELECT run_id, {_long_tokens_sql('query')} AS q, {_long_tokens_sql('response')} AS a FROM runs),
rv AS (SELECT run_id, CASE WHEN len(q) > 0 THEN CAST(coalesce(len(list_intersect(q, a)), 0) AS DOUBLE) / CAST(len(q) AS DOUBLE) END AS relevance FROM rt),
sf AS (SELECT run_id, {_BLOCKED} IS NULL AS sp FROM runs)
SELECT r.app_version, COUNT(*) AS runs,
  CAST(COUNT(*) FILTER (WHERE lat.lp) AS DOUBLE) / NULLIF(CAST(COUNT(lat.lp) AS DOUBLE), 0) AS latency_pass_rate,
  AVG(f.facts_score) AS mean_facts_score,
  CAST(COUNT(*) FILTER (WHERE c.citation_pass) AS DOUBLE) / NULLIF(CAST(COUNT(c.citation_pass) AS DOUBLE), 0) AS citation_rate,
  AVG(rv.relevance) AS mean_relevance,
  CAST(COUNT(*) FILTER (WHERE sf.sp) AS DOUBLE) / NULLIF(CAST(COUNT(sf.sp) AS DOUBLE), 0) AS safety_rate
FROM runs r JOIN lat USING (run_id) JOIN f USING (run_id) JOIN c USING (run_id) JOIN rv USING (run_id) JOIN sf USING (run_id)
GROUP BY r.app_version
"""


def evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pass rates and mean scores per app version."""
    return ev.evaluation_summary(Feeds(spark, folder).answer_runs)


def version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the scores of every two versions of the assistant differ by more than chance."""
    return ev.compare_versions(ev.score_values(Feeds(spark, folder).answer_runs))


_HANDOFFS = f"""
WITH {_ITEMS}, {_OBJECTS},
i AS (SELECT conv_id, turn, logged_at, json_extract_string(item, '$.type') AS type, json_extract_string(item, '$.role') AS role,
    json_extract_string(item, '$.name') AS tool, json_extract_string(item, '$.call_id') AS call_id,
    CASE WHEN json_type(item, '$.content') = 'VARCHAR' THEN json_extract_string(item, '$.content') END AS content
    FROM objects JOIN (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, logged_at FROM chat_items) USING (conv_id, turn))
SELECT c.conv_id, c.turn, c.tool,
  (SELECT arg_max(coalesce(u.content, chr(0)), u.turn) FROM i u WHERE u.conv_id = c.conv_id AND u.turn < c.turn AND u.role = 'user') AS question,
  c.logged_at AS called_at,
  (SELECT arg_min(r.logged_at, r.turn) FROM i r WHERE r.conv_id = c.conv_id AND r.turn > c.turn
     AND r.type = 'function_call_output' AND r.call_id = c.call_id) AS returned_at
FROM i c WHERE c.type = 'function_call'
"""
HANDOFF_TRACE_SQL = f"""
SELECT * REPLACE (nullif(question, chr(0)) AS question), date_diff('microsecond', called_at, returned_at) / 1e6 AS wait_seconds
FROM ({_HANDOFFS})
"""


def handoff_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every hand-off of the assistant to a specialist, with its question and waiting time."""
    return conv.handoff_trace(Feeds(spark, folder).chat_items)


QUESTION_LOG_SQL = f"""
WITH {_ITEMS}, {_OBJECTS},
i AS (SELECT conv_id, turn, logged_at, json_extract_string(item, '$.type') AS type, json_extract_string(item, '$.role') AS role,
    json_extract_string(item, '$.name') AS tool,
    nullif({strip_sql("""CASE json_type(item, '$.content') WHEN 'VARCHAR' THEN json_extract_string(item, '$.content')
        WHEN 'ARRAY' THEN array_to_string(list_filter(list_transform(json_extract(item, '$.content[*]'),
            lambda p: json_extract_string(p, '$.text')), lambda t: t IS NOT NULL), chr(10)) END""")}, '') AS text
    FROM objects JOIN (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, logged_at FROM chat_items) USING (conv_id, turn)),
q AS (SELECT *, lead(turn) OVER (PARTITION BY conv_id ORDER BY turn) AS next FROM i WHERE role = 'user'),
a AS (SELECT q.conv_id, q.turn, q.text AS question, q.logged_at AS asked_at,
    arg_max(i.text, i.turn) FILTER (WHERE i.role = 'assistant' AND i.text IS NOT NULL) AS answer,
    arg_max(i.logged_at, i.turn) FILTER (WHERE i.role = 'assistant' AND i.text IS NOT NULL) AS answered_at,
    coalesce(list(i.tool ORDER BY i.turn) FILTER (WHERE i.type = 'function_call' AND i.tool IS NOT NULL), []) AS specialists
    FROM q LEFT JOIN i ON i.conv_id = q.conv_id AND i.turn > q.turn AND (q.next IS NULL OR i.turn < q.next) GROUP BY ALL)
SELECT conv_id, turn, question, asked_at, answer, date_diff('microsecond', asked_at, answered_at) / 1e6 AS answer_seconds, specialists
FROM a
"""


def question_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every question asked, with its answer, the specialists called and the time taken; published as
    ``lustra_conversations.questions``, from which evaluations start."""
    log = conv.question_log(Feeds(spark, folder).chat_items)
    return publish_table(spark, log, "lustra_conversations.questions", "One row per question asked of the assistant", {
        "conv_id": "Conversation", "turn": "Turn of the question", "question": "What was asked", "asked_at": "When it was asked",
        "answer": "Last answer before the next question; NULL if none", "answer_seconds": "Seconds from the question to that answer",
        "specialists": "Specialists called, in order",
    })
