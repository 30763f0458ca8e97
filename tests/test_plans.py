"""Physical plans: JVM-only expressions in the table jobs, pruned scans, pushed filters."""

import contextlib
import io

import pytest

from lustra.plans import conversations, profile, retail


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JVM_ONLY = [
    retail.revenue_by_category, retail.top_customers, retail.monthly_revenue, retail.category_by_channel,
    retail.sales_enriched, retail.basket_size, profile.feed_quality_report, profile.profile_totals,
    conversations.history_normalize, conversations.final_answer, conversations.score_relevance,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_table_jobs(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(retail.revenue_by_category(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert any("order_item_id" in s and "loaded_at" not in s and "order_id" not in s for s in schemas)
    assert any("category" in s and "brand" not in s for s in schemas)


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(retail.monthly_revenue_for_year(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,order_date:date,loaded_at:timestamp_ntz>" in plan
    assert "Filter" in plan and "2024-01-01" in plan


def test_current_rows_limit_before_the_shuffle(spark, sf001):
    plan = plan_of(retail.top_customers(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


NO_PAIRS = [
    retail.sales_enriched, retail.revenue_reconciliation, profile.profile_totals, profile.feed_quality_report,
]


@pytest.mark.parametrize("job", NO_PAIRS, ids=[j.__name__ for j in NO_PAIRS])
def test_no_cartesian_products(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_vector_search_is_an_equi_join_on_cells(spark, sf001):
    from lustra.plans import documents

    plan = plan_of(documents.vector_ann(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "FlatMapCoGroupsInPandas" in plan


def test_quality_report_reads_the_lines_once(spark, sf001):
    from lustra.plans import profile

    plan = plan_of(profile.feed_quality_report(spark, sf001))
    assert sum("ReadSchema" in line and "discount_pct" in line for line in plan.splitlines()) == 1
