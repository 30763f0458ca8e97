"""Policy statements that contradict each other in their numbers."""

import datetime as dt

import pytest

from lustra.operators.policies import policy_conflicts
from lustra.plans import policies as jobs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, sf001, odd_dir, scale):
    folder = odd_dir if scale == "odd" else sf001
    assert_same(jobs.policy_conflicts(spark, folder), duck(folder, jobs.POLICY_CONFLICTS_SQL))


def test_only_statements_with_other_numbers_conflict(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    files = spark.createDataFrame([("a", early), ("b", late), ("c", late)], "path string, modification_time timestamp_ntz")
    # Made-up policies.
    parsed = spark.createDataFrame([
        ("a", "Returns take 30 days. Fees are 5.50 dollars!  RETURNS   take 30 days."), ("b", "Returns take 14 days"),
        ("c", "returns take 14 days. 2024."), ("c", "Fees are 5.50 dollars. No numbers here. 12 13."), ("a", None),
    ], "path string, element_text string")
    assert sorted(map(tuple, policy_conflicts(parsed, files).collect())) == [
        ("returns take # days", "14", 2, 2, "b", late), ("returns take # days", "30", 2, 1, "a", early)]
