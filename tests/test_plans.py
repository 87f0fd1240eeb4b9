"""Physical plans: the shapes that keep the jobs fast at scale."""

from __future__ import annotations

import pytest

from weblens.plans import access, cells, pageviews, scores, staff, tables, text, traffic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan_of(df) -> str:
    """The adaptive plan as executed, without the initial plan printed after it."""
    df.collect()
    return plan_of(df).split("== Initial Plan ==")[0]


def test_per_group_top_n_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(scores.group_top3(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_global_top_k_avoids_a_full_sort(spark, sf001):
    for df in (access.top_endpoints(spark, sf001), text.top_words(spark, sf001),
               pageviews.top_sessions(spark, sf001)):
        assert "TakeOrderedAndProject" in plan_of(df)


def test_access_report_scans_the_log_once(spark, sf001):
    plan = final_plan_of(access.access_report(spark, sf001))
    assert plan.count("access_lines.parquet") == 1
    assert "WindowGroupLimit" in plan and "Expand" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(access.top_endpoints(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    plan = plan_of(traffic.track_partition_scan(spark, sf001))
    assert "PushedFilters: [IsNotNull(ds), IsNotNull(hour), GreaterThanOrEqual(ds,20240301)" in plan


def test_aggregations_are_partial_before_the_shuffle(spark, sf001):
    from weblens.operators.traffic import daily_traffic
    for df in (text.word_count(spark, sf001), cells.cell_latest(spark, sf001),
               daily_traffic(traffic.track_log(spark, sf001))):
        assert "partial_" in plan_of(df)


@pytest.mark.parametrize("job", [
    access.access_report, traffic.pv_uv_join, scores.group_top3_salted, text.word_count,
    cells.cell_rows, staff.upper_names, staff.rounded_salaries, tables.raw_row_counts,
])
def test_no_python_in_the_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_sal_avg_sees_only_buffers(spark, sf001):
    plan = plan_of(staff.salary_sql_report(spark, sf001))
    python_at = plan.index("ArrowAggregatePython")
    assert "partial_sum" in plan[python_at:]


@pytest.mark.parametrize("job", [traffic.daily_top_urls, access.client_top3_endpoints,
                                 pageviews.daily_navigation_paths, scores.group_top3_salted])
def test_ranked_groups_are_limited_before_their_shuffle(spark, sf001, job):
    assert "WindowGroupLimit" in plan_of(job(spark, sf001))
