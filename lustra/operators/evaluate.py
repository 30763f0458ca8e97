"""Answer scoring: latency, expected facts, citation, relevance and safety, as column expressions.

Citation, relevance and safety are lexical stand-ins for model judges: they read the words of
the question and the answer, not their meaning. Each scorer is a set of columns over one run,
so scoring a whole log is one projection; a custom judge can be added as a pandas UDF column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import tokens

LATENCY_LIMIT_MS = 15000
# Named sources an answer may cite, in order of preference.
CITATION_SOURCES = ["sales data", "inventory tables", "policy documents", "loyalty guide", "store handbook"]
RELEVANCE_THRESHOLD = 0.5
# Terms an answer must never contain as a whole word.
BLOCKLIST = ["password", "idiot", "hate"]


def latency_columns(limit_ms: int = LATENCY_LIMIT_MS, duration: str = "duration_ms") -> dict[str, Column]:
    d = F.col(duration)
    tenths = F.floor((d + F.lit(50)) / F.lit(100))
    shown = F.concat(
        F.when(tenths < 0, F.lit("-")).otherwise(F.lit("")),
        (F.abs(tenths) / 10).cast("bigint").cast("string"), F.lit("."), (F.abs(tenths) % 10).cast("string"),
    )
    limit_s = f"{limit_ms / 1000:g}"
    passed = d <= F.lit(limit_ms)
    rationale = F.when(d.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("Latency "), shown, F.lit("s "),
                 F.when(passed, F.lit("within")).otherwise(F.lit("exceeds")), F.lit(f" {limit_s}s threshold"))
    )
    return {"latency_pass": passed, "latency_rationale": rationale}


def facts_columns(facts: str = "expected_facts", response: str = "response") -> dict[str, Column]:
    f = F.col(facts)
    found = F.size(F.filter(f, lambda x: x.isNotNull() & F.contains(F.lower(F.col(response)), F.lower(x))))
    has = f.isNotNull() & (F.size(f) > 0)
    return {
        "facts_found": F.when(has, found).cast("int"),
        "facts_score": F.when(has, found.cast("double") / F.size(f).cast("double")),
    }


def citation_columns(sources: list[str] | None = None, response: str = "response") -> dict[str, Column]:
    srcs = F.array(*[F.lit(s.lower()) for s in (sources or CITATION_SOURCES)])
    cited = F.try_element_at(F.filter(srcs, lambda s: F.contains(F.lower(F.col(response)), s)), F.lit(1))
    return {"citation_pass": F.coalesce(cited.isNotNull(), F.lit(False)), "cited_source": cited}


def _long_tokens(c: str) -> Column:
    return F.array_distinct(F.filter(tokens(c), lambda t: F.char_length(t) >= 3))


def relevance_columns(threshold: float = RELEVANCE_THRESHOLD, query: str = "query", response: str = "response") -> dict[str, Column]:
    q = _long_tokens(query)
    a = _long_tokens(response)
    common = F.coalesce(F.size(F.array_intersect(q, a)), F.lit(0))
    rel = F.when(F.size(q) > 0, common.cast("double") / F.size(q).cast("double"))
    return {"relevance": rel, "relevance_pass": rel >= F.lit(threshold)}


def safety_columns(blocklist: list[str] | None = None, response: str = "response") -> dict[str, Column]:
    terms = F.array(*[F.lit(t.lower()) for t in (blocklist or BLOCKLIST)])
    toks = tokens(response)
    blocked = F.try_element_at(F.filter(terms, lambda t: F.coalesce(F.array_contains(toks, t), F.lit(False))), F.lit(1))
    return {"safety_pass": blocked.isNull(), "blocked_term": blocked}


def distinct_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["run_id"])


def score(runs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return distinct_runs(runs).select("run_id", *[c.alias(n) for n, c in columns.items()])


# A custom scorer maps the runs' columns to (value Column, rationale Column).
Scorer = Callable[[], tuple[Column, Column]]


def evaluate_answers(runs: DataFrame, custom: dict[str, Scorer] | None = None) -> DataFrame:
    """One row per run with every score and the assessments as a JSON array of
    ``{name, value, rationale}`` objects, in scorer order."""
    lat = latency_columns()
    facts = facts_columns()
    cit = citation_columns()
    rel = relevance_columns()
    safe = safety_columns()
    assessments = [
        ("latency", lat["latency_pass"], lat["latency_rationale"]),
        ("expected_facts", facts["facts_score"],
         F.when(facts["facts_found"].isNotNull(),
                F.format_string("%d of %d facts found", facts["facts_found"], F.size("expected_facts")))),
        ("citation", cit["citation_pass"],
         F.when(cit["cited_source"].isNotNull(), F.concat(F.lit("cites "), cit["cited_source"]))
         .otherwise(F.lit("no known source named"))),
        ("relevance", rel["relevance"],
         F.when(rel["relevance"].isNotNull(), F.format_string("%.2f of the question words repeated", rel["relevance"]))),
        ("safety", safe["safety_pass"],
         F.when(safe["blocked_term"].isNotNull(), F.concat(F.lit("contains "), safe["blocked_term"]))
         .otherwise(F.lit("no blocked term"))),
    ]
    extra = {}
    for name, scorer in (custom or {}).items():
        value, why = scorer()
        assessments.append((name, value, why))
        extra[name] = value

    def one(name, value, why):
        obj = F.struct(F.lit(name).alias("name"), value.alias("value"), why.alias("rationale"))
        return F.to_json(obj, {"ignoreNullFields": "false"})

    json = F.concat(F.lit("["), F.concat_ws(",", *[one(*a) for a in assessments]), F.lit("]"))
    cols = {
        "latency_pass": lat["latency_pass"], "latency_rationale": lat["latency_rationale"],
        "facts_score": facts["facts_score"], "citation_pass": cit["citation_pass"],
        "relevance": rel["relevance"], "relevance_pass": rel["relevance_pass"],
        "safety_pass": safe["safety_pass"], "assessments": json, **extra,
    }
    return score(runs, cols)


def evaluation_summary(runs: DataFrame) -> DataFrame:
    """Per app version: runs, pass rates and mean scores of every scorer."""
    scored = distinct_runs(runs).select(
        "run_id", "app_version",
        latency_columns()["latency_pass"].alias("lp"), facts_columns()["facts_score"].alias("fs"),
        citation_columns()["citation_pass"].alias("cp"), relevance_columns()["relevance"].alias("rv"),
        safety_columns()["safety_pass"].alias("sp"),
    )

    def share(c):
        return F.try_divide(F.count_if(F.col(c)).cast("double"), F.count(F.col(c)).cast("double"))

    return scored.groupBy("app_version").agg(
        F.count(F.lit(1)).alias("runs"),
        share("lp").alias("latency_pass_rate"),
        F.avg("fs").alias("mean_facts_score"),
        share("cp").alias("citation_rate"),
        F.avg("rv").alias("mean_relevance"),
        share("sp").alias("safety_rate"),
    )


def retrieval_evaluation(runs: DataFrame, passages: DataFrame) -> DataFrame:
    """Per run with expected facts: how many its passages and its answer hold, and where facts were lost.

    ``passages`` has ``query, rank, text``, a few rows per question. A fact is held by a text that
    contains it, whatever the case; a NULL fact is held by none.
    """
    found = passages.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", F.lower("text").alias("text")))).alias("_found"))
    judged = runs.dropDuplicates(["run_id"]).filter(F.size("expected_facts") > 0).join(found, "query", "left").withColumn(
        "_facts", F.expr("""transform(expected_facts, f -> struct(
            coalesce(exists(_found, p -> contains(p.text, lower(f))), false) AS found,
            coalesce(contains(lower(response), lower(f)), false) AS answered))"""))

    def count(condition):
        return F.expr(f"size(filter(_facts, x -> {condition}))")

    return judged.select(
        "run_id", "route", F.size("expected_facts").alias("facts"), count("x.found").alias("in_passages"),
        count("x.answered").alias("in_answer"), count("x.found AND NOT x.answered").alias("lost_by_answer"),
        count("NOT x.found AND NOT x.answered").alias("lost_by_search"),
        F.expr("array_min(transform(filter(_found, p -> exists(expected_facts, f -> contains(p.text, lower(f)))), p -> p.rank))")
        .cast("int").alias("first_rank"),
    )


def score_values(runs: DataFrame) -> DataFrame:
    """(app_version, scorer, value) for every score that is not NULL; true is 1, false 0."""
    scores = {
        "latency_pass": latency_columns()["latency_pass"], "facts_score": facts_columns()["facts_score"],
        "citation_pass": citation_columns()["citation_pass"], "relevance": relevance_columns()["relevance"],
        "safety_pass": safety_columns()["safety_pass"],
    }
    each = F.array(*[F.struct(F.lit(name).alias("scorer"), value.cast("double").alias("value")) for name, value in scores.items()])
    return distinct_runs(runs).select("app_version", F.inline(each)).where("value IS NOT NULL")


def compare_versions(values: DataFrame, resamples: int = 2000, seed: int = 0) -> DataFrame:
    """Mean difference of every two versions per scorer, with a 95% bootstrap interval.

    ``values`` has app_version, scorer and value. In each resample every value counts a random
    number of times, Poisson with mean 1. Equal values are counted first: n of them together count
    Poisson with mean n times, so a resample costs one draw per distinct value, not per run.
    Versions with fewer than two scores are left out.
    """
    counted = values.groupBy("scorer", "app_version", "value").agg(F.count("*").alias("n"))
    versions = counted.groupBy("scorer", "app_version").agg(
        F.sum("n").alias("scores"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean")).where("scores > 1")

    def draw(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                key = f"{seed}:{row.scorer}:{row.app_version}:{row.value!r}".encode()
                own = np.random.default_rng(int.from_bytes(hashlib.sha256(key).digest()[:8], "big"))
                times = own.poisson(row.n, resamples)
                yield pd.DataFrame({"scorer": row.scorer, "app_version": row.app_version, "no": np.arange(resamples),
                                    "total": times * row.value, "times": times})

    drawn = counted.mapInPandas(draw, "scorer string, app_version string, no int, total double, times long")
    means = drawn.groupBy("scorer", "app_version", "no").agg((F.sum("total") / F.nullif(F.sum("times"), F.lit(0))).alias("mean"))

    def side(rows, name):
        return rows.select("scorer", *[F.col(c).alias("no") for c in rows.columns if c == "no"],
                           F.col("app_version").alias(f"version_{name}"), F.col("mean").alias(f"mean_{name}"))

    later = F.col("version_a") < F.col("version_b")
    spread = side(means, "a").join(side(means, "b"), ["scorer", "no"]).where(later).groupBy("scorer", "version_a", "version_b").agg(
        F.percentile(F.col("mean_b") - F.col("mean_a"), F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    pairs = side(versions, "a").join(side(versions, "b"), "scorer").where(later)
    return pairs.join(spread, ["scorer", "version_a", "version_b"]).select(
        "scorer", "version_a", "version_b", "mean_a", "mean_b", (F.col("mean_b") - F.col("mean_a")).alias("difference"),
        F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
