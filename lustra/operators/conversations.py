"""Conversation logs: history clean-up, final answers, tool attachments and routing, in bulk.

Every history item is one JSON text per ``(conv_id, turn)``. Items are parsed once into a
VARIANT, and all rules are column expressions over it, so a whole log is cleaned by one
projection per partition with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lustra.functions.text import is_blank, strip, tokens
from lustra.operators.running import last_seen

NO_FINAL_ANSWER = "No final answer."
NO_TOOL_TEXT = "The data tool returned no text."
SQL_LABEL = "SQL used:"

# A JSON text whose first non-blank character opens an object.
_OBJECT_START = r"^[\t\n\r ]*\{"


def parse_items(items: DataFrame, dedupe: bool = True) -> DataFrame:
    """History items once per ``(conv_id, turn)``, with the parsed item ``_v`` and ``_is_object``."""
    if dedupe:
        items = items.dropDuplicates(["conv_id", "turn"])
    return (
        items
        .withColumn("_v", F.expr("try_parse_json(item)"))
        .withColumn("_is_object", F.col("_v").isNotNull() & F.col("item").rlike(_OBJECT_START))
    )


def _field(name: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$.{name}', 'string')")


def _content_kind() -> Column:
    return F.expr("schema_of_variant(variant_get(_v, '$.content'))")


def _content_string() -> Column:
    return F.when(_content_kind() == "STRING", F.expr("try_variant_get(_v, '$.content', 'string')"))


def _output_text_joined() -> Column:
    return F.expr(
        "array_join(transform(filter(try_variant_get(_v, '$.content', 'array<variant>'), "
        "p -> try_variant_get(p, '$.type', 'string') = 'output_text'), "
        "p -> coalesce(try_variant_get(p, '$.text', 'string'), '')), '\n')"
    )


def _part_texts_joined() -> Column:
    return F.expr(
        "array_join(filter(transform(try_variant_get(_v, '$.content', 'array<variant>'), "
        "p -> try_variant_get(p, '$.text', 'string')), t -> t IS NOT NULL), ' ')"
    )


def normalize_history(items: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Clean history items in bulk; returns ``(normalized, quarantined)``.

    Rules, first match wins: tool calls and tool outputs are dropped; items that are not assistant
    messages stay as they are; an assistant message with string content collapses to that text;
    one with a list of parts and no ``id`` key collapses to its ``output_text`` parts joined by
    newlines; anything else stays as it is. Items that are NULL or not a JSON object go to the
    quarantine with their ``conv_id`` and ``turn``.
    """
    parsed = parse_items(items, dedupe)
    quarantined = parsed.filter(~F.col("_is_object")).select(
        "conv_id", "turn", "item",
        F.when(F.col("item").isNull(), F.lit("null_item")).otherwise(F.lit("not_a_json_object")).alias("reason"),
    )
    objects = parsed.filter(F.col("_is_object"))
    kind = _content_kind()
    item_type = _field("type")
    role = _field("role")
    has_id = F.expr("variant_get(_v, '$.id')").isNotNull()
    assistant_message = F.coalesce((item_type == "message") & (role == "assistant"), F.lit(False))
    as_string = assistant_message & F.coalesce(kind == "STRING", F.lit(False))
    as_parts = assistant_message & F.coalesce(kind.startswith("ARRAY"), F.lit(False)) & ~has_id
    content = F.when(as_parts, _output_text_joined()).otherwise(_content_string())
    normalized = (
        objects.filter(~F.coalesce(item_type.isin("function_call", "function_call_output"), F.lit(False)))
        .select("conv_id", "turn", role.alias("role"), content.alias("content"), (as_string | as_parts).alias("changed"))
    )
    return normalized, quarantined


def final_answer(normalized: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: the stripped text of its last non-blank assistant row, or a fixed message."""
    answers = (
        normalized.filter((F.col("role") == "assistant") & F.col("content").isNotNull() & ~is_blank("content"))
        .groupBy("conv_id")
        .agg(F.max_by(strip("content"), "turn").alias("answer"))
    )
    ids = conversations.select("conv_id").distinct()
    return ids.join(answers, "conv_id", "left").select(
        "conv_id",
        F.coalesce(F.col("answer"), F.lit(NO_FINAL_ANSWER)).alias("answer"),
        F.col("answer").isNotNull().alias("has_answer"),
    )


def final_message_text(items: DataFrame) -> DataFrame:
    """Per conversation: turn, role and joined part texts of its last ``message`` item."""
    parsed = parse_items(items).filter(F.col("_is_object"))
    kind = _content_kind()
    text = F.when(kind == "STRING", _content_string()).when(kind.startswith("ARRAY"), _part_texts_joined())
    messages = parsed.filter(F.coalesce(_field("type") == "message", F.lit(False))).select(
        "conv_id", F.struct(F.col("turn"), _field("role").alias("role"), text.alias("text")).alias("m")
    )
    last = messages.groupBy("conv_id").agg(F.max_by("m", "m.turn").alias("m"))
    ids = items.select("conv_id").distinct()
    return ids.join(last, "conv_id", "left").select("conv_id", "m.turn", "m.role", "m.text")


def flatten_attachments(runs: DataFrame) -> DataFrame:
    """Per run: the text-to-SQL attachments as one labelled text, SQL first, then the answer."""
    per_part = F.expr(
        "filter(flatten(transform(attachments, a -> array("
        f"CASE WHEN a.sql IS NOT NULL AND a.sql != '' THEN concat('{SQL_LABEL}', '\n', a.sql) END, "
        "CASE WHEN a.text IS NOT NULL AND a.text != '' THEN a.text END))), x -> x IS NOT NULL)"
    )
    return (
        runs.dropDuplicates(["run_id"])
        .select("run_id", per_part.alias("_parts"))
        .select(
            "run_id",
            F.when(F.coalesce(F.size("_parts"), F.lit(0)) > 0, F.array_join("_parts", "\n\n"))
            .otherwise(F.lit(NO_TOOL_TEXT)).alias("tool_text"),
            F.coalesce(F.size("_parts"), F.lit(0)).cast("int").alias("part_count"),
        )
    )


# Topic words of the three specialists: data questions, policy documents, and the clock.
DATA_WORDS = (
    "revenue sales sold sell orders order spend spending customers customer brands brand products "
    "product category categories stores store reorder reorders inventory stock basket share monthly "
    "average top units"
).split()
DOCUMENT_WORDS = (
    "policy return returns refund refunds loyalty tier tiers membership members perks shipping gift "
    "card cards expire privacy payment consultations sunscreen opened"
).split()
TIME_WORDS = "time date today".split()


def route_column(text, data_words=DATA_WORDS, document_words=DOCUMENT_WORDS, time_words=TIME_WORDS) -> Column:
    """The specialist for a question by its topic words: both, data, documents, time or general."""
    toks = tokens(text)
    data = F.arrays_overlap(toks, F.array(*[F.lit(w) for w in data_words]))
    docs = F.arrays_overlap(toks, F.array(*[F.lit(w) for w in document_words]))
    clock = F.arrays_overlap(toks, F.array(*[F.lit(w) for w in time_words]))
    return (
        F.when(toks.isNull(), F.lit(None).cast("string"))
        .when(data & docs, "both")
        .when(data, "data")
        .when(docs, "documents")
        .when(clock, "time")
        .otherwise("general")
    )


def route_questions(runs: DataFrame, text: str = "query") -> DataFrame:
    """Per distinct run: the route of its question."""
    return runs.dropDuplicates(["run_id"]).select("run_id", route_column(text).alias("route"))


TURNS_PER_BLOCK = 10_000


def handoff_trace(items: DataFrame) -> DataFrame:
    """Every hand-off to a specialist: the question before it, the tool, and how long it took."""
    return handoffs(items).drop("call_id")


def tool_outputs(items: DataFrame) -> DataFrame:
    """What specialists returned: ``conv_id, call_id, turn, logged_at`` of every output item."""
    outputs = parse_items(items).filter(F.col("_is_object") & (_field("type") == "function_call_output"))
    return outputs.select("conv_id", _field("call_id").alias("call_id"), "turn", "logged_at")


def user_items(items: DataFrame) -> DataFrame:
    """The items in which a user speaks, as they are."""
    return parse_items(items).filter(F.col("_is_object") & (_field("role") == "user")).select(*items.columns)


def handoffs(items: DataFrame) -> DataFrame:
    """``handoff_trace`` with the ``call_id`` of each hand-off.

    The question is the nearest earlier user item (NULL when its content is not a text), the return
    is the first later output with the same call id. A long conversation is scanned in blocks of
    turns, each of which takes over the last question of the blocks before it.
    """
    parsed = parse_items(items).filter(F.col("_is_object")).select(
        "conv_id", "turn", "logged_at", _field("type").alias("type"), _field("name").alias("tool"), _field("call_id").alias("call_id"),
        F.when(_field("role") == "user", F.struct(_content_string().alias("text"))).alias("asked"),
        F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("_block"),
    )
    earlier = Window.partitionBy("conv_id", "_block").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    blocks = parsed.groupBy("conv_id", "_block").agg(F.max_by("asked", F.when(F.col("asked").isNotNull(), F.col("turn"))).alias("asked"))
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("conv_id", "_block", F.last("asked", ignorenulls=True).over(before).alias("_carried"))
    calls = (
        parsed.withColumn("_asked", F.last("asked", ignorenulls=True).over(earlier))
        .filter(F.col("type").isin("function_call", "function_call_output"))
        .join(carried, ["conv_id", "_block"])
    )
    # Read backwards, the last output seen is the next one; items without a call id stand alone.
    alone = F.when(F.col("call_id").isNull(), F.col("turn"))
    later = Window.partitionBy("conv_id", "call_id", alone).orderBy(F.desc("turn")).rowsBetween(Window.unboundedPreceding, -1)
    output = F.when(F.col("type") == "function_call_output", F.struct("logged_at"))
    return (
        calls.withColumn("_returned", F.last(output, ignorenulls=True).over(later))
        .filter(F.col("type") == "function_call")
        .select("conv_id", "turn", "call_id", "tool", F.coalesce("_asked", "_carried")["text"].alias("question"),
                F.col("logged_at").alias("called_at"), F.col("_returned.logged_at").alias("returned_at"))
        .withColumn("wait_seconds", F.expr("timestampdiff(MICROSECOND, called_at, returned_at) / 1e6"))
    )


def question_log(items: DataFrame, span: int = TURNS_PER_BLOCK) -> DataFrame:
    """One row per user item: its text, the last answer before the next user item, the seconds until
    then and the specialists called meanwhile.

    An item's text is its content, or the texts of its parts one per line, without outer white space;
    an empty one is NULL.
    """
    parts = F.expr(
        "array_join(filter(transform(try_variant_get(_v, '$.content', 'array<variant>'), "
        "p -> try_variant_get(p, '$.text', 'string')), t -> t IS NOT NULL), '\n')"
    )
    text = F.nullif(strip(F.when(_content_kind().startswith("ARRAY"), parts).otherwise(_content_string())), F.lit(""))
    read = parse_items(items).filter("_is_object").select(
        "conv_id", "turn", "logged_at", _field("role").alias("role"), text.alias("text"),
        F.when(_field("type") == "function_call", _field("name")).alias("specialist"),
    ).withColumn("asked", F.when(F.col("role") == "user", F.col("turn")))
    answer = F.when((F.col("role") == "assistant") & F.col("text").isNotNull(), F.col("turn"))
    question = F.when(F.col("role") == "user", F.col("turn"))
    per_question = last_seen(read, ["conv_id"], "turn", ["asked"], span).filter("asked IS NOT NULL").groupBy("conv_id", "asked").agg(
        F.max_by(F.struct("text", "logged_at"), question).alias("q"),
        F.max_by(F.struct("text", "logged_at"), answer).alias("a"),
        F.sort_array(F.collect_list(F.when(F.col("specialist").isNotNull(), F.struct("turn", "specialist")))).alias("calls"),
    )
    return per_question.select(
        "conv_id", F.col("asked").alias("turn"), F.col("q.text").alias("question"), F.col("q.logged_at").alias("asked_at"),
        F.col("a.text").alias("answer"), F.col("a.logged_at").alias("_answered_at"), F.col("calls.specialist").alias("specialists"),
    ).withColumn("answer_seconds", F.expr("timestampdiff(MICROSECOND, asked_at, _answered_at) / 1e6")).select(
        "conv_id", "turn", "question", "asked_at", "answer", "answer_seconds", "specialists")
