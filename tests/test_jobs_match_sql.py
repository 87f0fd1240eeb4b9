"""Every job with a SQL statement of its result matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

import os

from tests.conftest import duck_views, table_dir
from tests.helpers import bag
from weblens.plans import access, cells, journeys, pageviews, scores, staff, tables, text, traffic, visits

CASES = [
    (access.parse_access_log, access.PARSED_ACCESS_LOG_SQL),
    (access.valid_access_lines, access.VALID_ACCESS_LINES_SQL),
    (access.content_size_stats, access.CONTENT_SIZE_STATS_SQL),
    (access.response_code_counts, access.RESPONSE_CODE_COUNTS_SQL),
    (access.frequent_ips, access.FREQUENT_IPS_SQL),
    (access.top_endpoints, access.TOP_ENDPOINTS_SQL),
    (access.access_reject_summary, access.ACCESS_REJECT_SUMMARY_SQL),
    (access.daily_access_volume, access.DAILY_ACCESS_VOLUME_SQL),
    (access.client_top3_endpoints, access.CLIENT_TOP3_ENDPOINTS_SQL),
    (access.endpoint_bytes_top10, access.ENDPOINT_BYTES_TOP10_SQL),
    (access.daily_status_counts, access.DAILY_STATUS_COUNTS_SQL),
    (access.endpoint_error_rate, access.ENDPOINT_ERROR_RATE_SQL),
    (access.hourly_status_mix, access.HOURLY_STATUS_MIX_SQL),
    (access.access_report, access.ACCESS_REPORT_SQL),
    (access.access_report_sql, access.ACCESS_REPORT_SQL_SQL),
    (traffic.non_blank_track_lines, traffic.NON_BLANK_TRACK_LINES_SQL),
    (traffic.complete_track_lines, traffic.COMPLETE_TRACK_LINES_SQL),
    (traffic.track_fields, traffic.TRACK_FIELDS_SQL),
    (traffic.parse_track_log, traffic.PARSE_TRACK_LOG_SQL),
    (traffic.daily_pv, traffic.DAILY_PV_SQL),
    (traffic.distinct_visitors, traffic.DISTINCT_VISITORS_SQL),
    (traffic.daily_uv, traffic.DAILY_UV_SQL),
    (traffic.pv_uv_union, traffic.PV_UV_UNION_SQL),
    (traffic.pv_uv_join, traffic.PV_UV_JOIN_SQL),
    (traffic.daily_traffic, traffic.DAILY_TRAFFIC_SQL),
    (traffic.tuple_text_export, traffic.TUPLE_TEXT_EXPORT_SQL),
    (traffic.track_reject_summary, traffic.TRACK_REJECT_SUMMARY_SQL),
    (traffic.hourly_traffic, traffic.HOURLY_TRAFFIC_SQL),
    (traffic.second_hop_rate, traffic.SECOND_HOP_RATE_SQL),
    (traffic.daily_top_urls, traffic.DAILY_TOP_URLS_SQL),
    (traffic.track_partition_scan, traffic.TRACK_PARTITION_SCAN_SQL),
    (visits.landing_page_report, visits.LANDING_PAGE_REPORT_SQL),
    (visits.visitor_retention, visits.VISITOR_RETENTION_SQL),
    (visits.search_term_report, visits.SEARCH_TERM_REPORT_SQL),
    (visits.client_peak_load, visits.CLIENT_PEAK_LOAD_SQL),
    (visits.load_click_table, visits.LOAD_CLICK_TABLE_SQL),
    (journeys.related_items, journeys.RELATED_ITEMS_SQL),
    (journeys.item_search_context, journeys.ITEM_SEARCH_CONTEXT_SQL),
    (journeys.funnel_report, journeys.FUNNEL_REPORT_SQL),
    (journeys.traffic_anomalies, journeys.TRAFFIC_ANOMALIES_SQL),
    (tables.raw_row_counts, tables.RAW_ROW_COUNTS_SQL),
    (pageviews.parse_page_views, pageviews.PARSE_PAGE_VIEWS_SQL),
    (pageviews.top_sessions, pageviews.TOP_SESSIONS_SQL),
    (pageviews.city_page_views, pageviews.CITY_PAGE_VIEWS_SQL),
    (pageviews.top_referers, pageviews.TOP_REFERERS_SQL),
    (pageviews.top_sessions_report, pageviews.TOP_SESSIONS_REPORT_SQL),
    (pageviews.session_durations, pageviews.SESSION_DURATIONS_SQL),
    (pageviews.daily_navigation_paths, pageviews.DAILY_NAVIGATION_PATHS_SQL),
    (scores.parse_scores, scores.PARSE_SCORES_SQL),
    (scores.group_top3, scores.GROUP_TOP3_SQL),
    (scores.group_top3_salted, scores.GROUP_TOP3_SALTED_SQL),
    (scores.group_values, scores.GROUP_VALUES_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.word_count_export, text.WORD_COUNT_EXPORT_SQL),
    (text.word_count_compacted, text.WORD_COUNT_COMPACTED_SQL),
    (cells.cell_latest, cells.CELL_LATEST_SQL),
    (cells.word_counts_to_cells, cells.WORD_COUNTS_TO_CELLS_SQL),
    (staff.rounded_salaries, staff.ROUNDED_SALARIES_SQL),
    (staff.salary_avg, staff.SALARY_AVG_SQL),
    (staff.dept_salary_avg, staff.DEPT_SALARY_AVG_SQL),
    (staff.salary_sql_report, staff.SALARY_SQL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql(spark, sf001, duck_sf001, job, sql):
    got = bag(job(spark, sf001).collect())
    want = bag(duck_sf001.sql(sql).fetchall())
    assert got == want


ODD = table_dir("odd")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables next to the scale folders")
@pytest.mark.parametrize("job,sql", CASES, ids=[f"odd-{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    """The same comparison over small tables full of NULLs, repeated rows and repeated keys."""
    assert bag(job(spark, ODD).collect()) == bag(duck_views(ODD).sql(sql).fetchall())


def test_upper_names_is_unicode_upper(spark, sf001):
    rows = staff.upper_names(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/emp.parquet").count()
    assert all(r.ename_upper == (None if r.ename is None else r.ename.upper()) for r in rows)


def test_approximations_within_tolerance(spark, sf001, duck_sf001):
    clients = access.approx_distinct_clients(spark, sf001).first()[0]
    exact = duck_sf001.sql(f"SELECT count(DISTINCT ip) FROM ({access.PARSED_ACCESS_LOG_SQL})").fetchall()[0][0]
    assert abs(clients - exact) <= 0.05 * exact
    words = text.approx_distinct_words(spark, sf001).first()[0]
    exact = duck_sf001.sql(f"SELECT count(DISTINCT word) FROM ({text.TOKENS_SQL})").fetchall()[0][0]
    assert abs(words - exact) <= 0.05 * exact
    approx_uv = {r.day: r.uv_approx for r in traffic.approx_daily_uv(spark, sf001).collect()}
    exact_uv = dict(duck_sf001.sql(traffic.DAILY_UV_SQL).fetchall())
    assert approx_uv.keys() == exact_uv.keys()
    assert all(abs(approx_uv[d] - exact_uv[d]) <= 0.05 * exact_uv[d] for d in exact_uv)


def test_quantiles_by_rank(spark, sf001, duck_sf001):
    q = access.approx_content_size_quantiles(spark, sf001).first()
    sizes = sorted(r[0] for r in duck_sf001.sql(
        f"SELECT content_size FROM ({access.PARSED_ACCESS_LOG_SQL})").fetchall())
    n = len(sizes)
    for value, frac in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        assert value in set(sizes)
        smaller = sum(1 for s in sizes if s < value)
        no_larger = sum(1 for s in sizes if s <= value)
        assert smaller <= frac * n + 0.01 * n and no_larger >= frac * n - 0.01 * n
