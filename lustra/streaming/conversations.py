"""Streaming conversation and evaluation jobs: final answers and daily latency pass rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import is_blank, strip
from lustra.operators.conversations import NO_FINAL_ANSWER, handoffs, normalize_history, tool_outputs, user_items
from lustra.operators.current import latest
from lustra.operators.evaluate import LATENCY_LIMIT_MS
from lustra.session import materialize
from lustra.streaming.common import BATCH_FILES, KeyedLog, VersionedTable, feed_stream, run_available


def final_answer_stream(
    spark: SparkSession, landing: str, state: str, max_files_per_trigger: int | None = BATCH_FILES,
    compact_every: int = 8,
) -> DataFrame:
    """Keep every conversation's final assistant answer as history items land, in any order.

    Each item is normalized on its own; the state keeps, per conversation, the answer-bearing
    item with the highest turn (a maximum, so repeats and replays change nothing). Changed
    conversations are appended to the keyed output table.
    """
    items = feed_stream(spark, landing, "chat_items", max_files_per_trigger)
    normalized, _ = normalize_history(items.drop("logged_at"), dedupe=False)
    eligible = (F.col("role") == "assistant") & F.col("content").isNotNull() & ~is_blank("content")
    candidates = normalized.select(
        "conv_id", F.when(eligible, F.struct(F.col("turn"), strip("content").alias("answer"))).alias("c")
    )
    seen = items.select("conv_id", F.lit(None).cast(candidates.schema["c"].dataType).alias("c"))
    per_conv = candidates.unionByName(seen).groupBy("conv_id").agg(F.max("c").alias("best"))
    # The state store holds each conversation's answer so far; a batch emits only the changed
    # conversations, appended as a delta in which the newest batch wins.
    out = KeyedLog(spark, f"{state}/final_answers", key=["conv_id"], order=[], compact_every=compact_every)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "conv_id",
            F.coalesce(F.col("best.answer"), F.lit(NO_FINAL_ANSWER)).alias("answer"),
            F.col("best").isNotNull().alias("has_answer"),
        )
        out.append(rows, batch_id)

    run_available(per_conv, f"{state}/_checkpoints/final_answers", merge, output_mode="update")
    return out.read()


def latency_pass_rate_daily(
    spark: SparkSession, landing: str, state: str, limit_ms: int = LATENCY_LIMIT_MS,
    max_files_per_trigger: int | None = BATCH_FILES,
) -> DataFrame:
    """Daily share of answers within the latency limit, each run counted once."""
    runs = feed_stream(spark, landing, "answer_runs", max_files_per_trigger).dropDuplicates(["run_id"])
    daily = runs.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("duration_ms").alias("timed_runs"),
        F.count_if(F.col("duration_ms") <= limit_ms).alias("passed"),
    )
    out = VersionedTable(spark, f"{state}/latency_daily")

    def publish(batch: DataFrame, batch_id: int) -> None:
        rate = F.when(F.col("timed_runs") > 0, F.col("passed").cast("double") / F.col("timed_runs").cast("double"))
        out.publish(batch.select("day", "runs", "timed_runs", "passed", rate.alias("pass_rate")), batch_id)

    run_available(daily, f"{state}/_checkpoints/latency_daily", publish, output_mode="complete")
    return out.read()


LIMIT_SECONDS = 15


def overdue_handoffs(
    spark: SparkSession, landing: str, state: str, limit_seconds: int = LIMIT_SECONDS,
    max_files_per_trigger: int | None = BATCH_FILES,
) -> DataFrame:
    """Every hand-off to a specialist without a result within ``limit_seconds``, reported as soon as the
    log is that far; items land in the order they were logged.

    Between micro-batches two things are kept: the calls still ``waiting``, which are those of the last
    ``limit_seconds``, and each conversation's last question. The batch is done once the questions have
    it. Until then a repeat starts from the calls that waited before it and reports the same again.
    """
    items = feed_stream(spark, landing, "chat_items", max_files_per_trigger).dropDuplicates(["conv_id", "turn"])
    asked = KeyedLog(spark, f"{state}/asked", key=["conv_id"], order=["turn"])
    overdue = KeyedLog(spark, f"{state}/overdue", key=["conv_id", "turn"], order=[])
    waiting = VersionedTable(spark, f"{state}/waiting")
    clock = VersionedTable(spark, f"{state}/clock")
    call = ["conv_id", "turn", "call_id", "tool", "question", "called_at"]

    def report(batch: DataFrame, batch_id: int) -> None:
        if asked.covers(batch_id):
            return
        batch = materialize(batch, "handoffs")
        earlier = asked.read((batch, ["conv_id"]))
        calls = handoffs(batch if earlier is None else batch.unionByName(earlier)).select(*call, "returned_at")
        open_calls = waiting.read(before=batch_id)
        if open_calls is not None:
            outputs = tool_outputs(batch).withColumnsRenamed({"turn": "_turn", "logged_at": "_at"})
            returned = open_calls.join(outputs, ["conv_id", "call_id"]).filter("_turn > turn").groupBy("conv_id", "turn").agg(
                F.min_by("_at", "_turn").alias("returned_at"))
            calls = calls.unionByName(open_calls.join(returned, ["conv_id", "turn"], "left"))

        times = batch.select(F.col("logged_at").alias("now"))
        before = clock.read(before=batch_id)
        clock.publish((times if before is None else times.union(before)).agg(F.max("now").alias("now")), batch_id)
        now = F.lit(clock.read().first().now).cast("timestamp_ntz")
        waited = F.timestamp_diff("MICROSECOND", F.col("called_at"), F.coalesce("returned_at", now))
        judged = materialize(calls.withColumn("_late", waited > limit_seconds * 1_000_000), "handoffs")
        waiting.publish(judged.filter("NOT _late AND returned_at IS NULL").select(*call), batch_id)
        overdue.append(judged.filter("_late").select("conv_id", "turn", "tool", "question", "called_at"), batch_id)
        asked.append(latest(user_items(batch), ["conv_id"], "turn"), batch_id)

    run_available(items, f"{state}/_checkpoints/overdue", report, output_mode="append")
    return overdue.read()
