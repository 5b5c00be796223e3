"""Plan checks: no cartesian or nested-loop joins, no Python UDFs, pruned day scans."""

from __future__ import annotations

import pytest

from emporia.plans import (
    cdcjobs, daujobs, logjobs, qualityjobs, reportjobs, searchjobs,
)

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython",
             "ArrowEvalPython"]

QUERIES = [
    logjobs.log_pages, logjobs.log_actions, logjobs.log_displays, logjobs.log_starts,
    logjobs.log_errors, logjobs.log_rejects, logjobs.session_entries, logjobs.sessions_build,
    qualityjobs.log_arrival_lag, qualityjobs.delivery_duplicates,
    cdcjobs.dim_snapshot, cdcjobs.user_age_as_of, cdcjobs.order_lines_typed, cdcjobs.order_enriched,
    cdcjobs.order_match_status, cdcjobs.order_status_current, cdcjobs.order_milestones, cdcjobs.dim_history,
    daujobs.dau_total, daujobs.dau_by_hour, daujobs.dau_realtime,
    searchjobs.item_match, searchjobs.item_token_index, searchjobs.item_detail_page,
    searchjobs.item_detail_total, searchjobs.item_stats_by_field, searchjobs.item_stats_gender,
    searchjobs.item_stats_age, searchjobs.item_search_batch, searchjobs.item_stats_batch,
    reportjobs.report_pv_daily, reportjobs.report_uv_daily, reportjobs.report_uv_daily_approx,
    reportjobs.report_visit_total, reportjobs.report_new_vs_returning, reportjobs.report_channel_pv,
    reportjobs.report_channel_bounce, reportjobs.report_page_path, reportjobs.report_funnel,
    reportjobs.report_paying_users, reportjobs.report_user_total, reportjobs.report_order_total,
    reportjobs.report_orders_by_area, reportjobs.report_category_share,
    reportjobs.report_top_products, reportjobs.report_top_brands, reportjobs.daily_kpis,
    reportjobs.report_retention, reportjobs.order_funnel_by_channel, reportjobs.item_conversion_daily,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_pairwise_join_or_python(spark, sf0001, query):
    qe = query(spark, sf0001)._jdf.queryExecution()
    plan = qe.optimizedPlan().toString() + qe.executedPlan().toString()
    assert not [b for b in FORBIDDEN if b in plan]


def test_keyed_table_day_scan_prunes_partitions(spark, sf0001, scratch):
    table = cdcjobs.wide_table(f"{scratch}/wide")
    from emporia.plans import inputs

    table.write_batch(inputs.order_wide(spark, sf0001), 0)
    day = table.current(spark, ("2025-03-15", "2025-03-15"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(create_date" in plan and "2025-03-13" in plan
