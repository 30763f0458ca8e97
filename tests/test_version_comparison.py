import os

import numpy as np
import pytest

from lustra.operators import evaluate
from lustra.plans import conversations


def test_intervals_hold_the_true_difference(spark):
    # Made-up scores: 40 versions of one scorer, all with the same true mean.
    rnd = np.random.default_rng(3)
    rows = [(f"v{v:02}", "relevance", float(x)) for v in range(40) for x in rnd.binomial(4, 0.6, 300) / 4]
    found = evaluate.compare_versions(spark.createDataFrame(rows, "app_version string, scorer string, value double"), 800).collect()
    assert len(found) == 40 * 39 / 2
    assert 0.92 < np.mean([r.low <= 0 <= r.high for r in found]) < 0.98
    own = {v: np.array([x for w, _, x in rows if w == v]) for v in {r[0] for r in rows}}
    for r in found:
        a, b = own[r.version_a], own[r.version_b]
        s = np.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
        assert r.difference == pytest.approx(b.mean() - a.mean()) and r.low <= r.high
        assert abs(r.low - (r.difference - 1.96 * s)) < 0.4 * s and abs(r.high - (r.difference + 1.96 * s)) < 0.4 * s


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_means_equal_those_of_the_summary(spark, data_dir, odd_dir, folder):
    path = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    summary = {r.app_version: r for r in conversations.evaluation_summary(spark, path).collect()}
    names = {"latency_pass": "latency_pass_rate", "facts_score": "mean_facts_score", "citation_pass": "citation_rate",
             "relevance": "mean_relevance", "safety_pass": "safety_rate"}
    found = conversations.version_comparison(spark, path).collect()
    assert {r.scorer for r in found} == set(names)
    for r in found:
        assert r.mean_a == pytest.approx(summary[r.version_a][names[r.scorer]])
        assert r.mean_b == pytest.approx(summary[r.version_b][names[r.scorer]])


def test_few_scores(spark):
    rows = [("a", "x", 1.0), ("a", "x", 0.0), ("b", "x", 1.0), ("c", "x", 1.0), ("c", "x", 1.0), ("c", "y", 1.0)]
    found = evaluate.compare_versions(spark.createDataFrame(rows, "app_version string, scorer string, value double")).collect()
    assert [(r.scorer, r.version_a, r.version_b, r.difference) for r in found] == [("x", "a", "c", 0.5)]
    assert 0 <= found[0].low <= found[0].high <= 1
