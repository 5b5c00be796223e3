"""Spark queries against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff
from emporia.plans import (
    cdcjobs, cdcsql, daujobs, logjobs, logsql, qualityjobs, reportjobs, searchjobs, searchsql,
    sinkjobs,
)

CASES = [
    (logjobs.log_split, logsql.LOG_SPLIT_SQL),
    (logjobs.log_pages, logsql.LOG_PAGES_SQL),
    (logjobs.log_actions, logsql.LOG_ACTIONS_SQL),
    (logjobs.log_displays, logsql.LOG_DISPLAYS_SQL),
    (logjobs.log_starts, logsql.LOG_STARTS_SQL),
    (logjobs.log_errors, logsql.LOG_ERRORS_SQL),
    (logjobs.log_rejects, logsql.LOG_REJECTS_SQL),
    (logjobs.session_entries, logsql.SESSION_ENTRIES_SQL),
    (qualityjobs.log_arrival_lag, logsql.LOG_ARRIVAL_LAG_SQL),
    (qualityjobs.delivery_duplicates, logsql.DELIVERY_DUPLICATES_SQL),
    (daujobs.dau_total, logsql.DAU_TOTAL_SQL),
    (daujobs.dau_by_hour, logsql.DAU_BY_HOUR_SQL),
    (daujobs.dau_realtime, logsql.DAU_REALTIME_SQL),
    (reportjobs.report_pv_daily, logsql.REPORT_PV_DAILY_SQL),
    (reportjobs.report_uv_daily, logsql.REPORT_UV_DAILY_SQL),
    (reportjobs.report_visit_total, logsql.REPORT_VISIT_TOTAL_SQL),
    (reportjobs.report_channel_pv, logsql.REPORT_CHANNEL_PV_SQL),
    (reportjobs.report_funnel, logsql.REPORT_FUNNEL_SQL),
    (cdcjobs.dim_snapshot, cdcsql.DIM_SNAPSHOT_SQL),
    (cdcjobs.dim_snapshot_keep_deleted, cdcsql.DIM_SNAPSHOT_KEEP_DELETED_SQL),
    (cdcjobs.user_age_as_of, cdcsql.USER_AGE_AS_OF_SQL),
    (cdcjobs.order_lines_typed, cdcsql.ORDER_LINES_TYPED_SQL),
    (cdcjobs.order_status_current, cdcsql.ORDER_STATUS_CURRENT_SQL),
    (cdcjobs.order_match_status, cdcsql.ORDER_MATCH_STATUS_SQL),
    (cdcjobs.order_wide_build, cdcsql.ORDER_WIDE_BUILD_SQL),
    (daujobs.dau_build, logsql.DAU_BUILD_SQL),
    (logjobs.sessions_build, logsql.SESSIONS_BUILD_SQL),
    (reportjobs.report_channel_bounce, logsql.REPORT_CHANNEL_BOUNCE_SQL),
    (reportjobs.report_new_vs_returning, logsql.REPORT_NEW_VS_RETURNING_SQL),
    (reportjobs.report_page_path, logsql.REPORT_PAGE_PATH_SQL),
    (searchjobs.item_match, searchsql.ITEM_MATCH_SQL),
    (searchjobs.item_detail_total, searchsql.ITEM_DETAIL_TOTAL_SQL),
    (searchjobs.item_stats_gender, searchsql.ITEM_STATS_GENDER_SQL),
    (searchjobs.item_stats_age, searchsql.ITEM_STATS_AGE_SQL),
    (searchjobs.item_token_index, searchsql.ITEM_TOKEN_INDEX_SQL),
    (reportjobs.report_order_total, searchsql.REPORT_ORDER_TOTAL_SQL),
    (reportjobs.report_orders_by_area, searchsql.REPORT_ORDERS_BY_AREA_SQL),
    (searchjobs.item_stats_by_field, searchsql.ITEM_STATS_BY_FIELD_SQL),
    (searchjobs.item_detail_page, searchsql.ITEM_DETAIL_PAGE_SQL),
    (reportjobs.report_category_share, searchsql.REPORT_CATEGORY_SHARE_SQL),
    (reportjobs.report_top_products, searchsql.REPORT_TOP_PRODUCTS_SQL),
    (reportjobs.report_top_brands, searchsql.REPORT_TOP_BRANDS_SQL),
    (reportjobs.report_paying_users, searchsql.REPORT_PAYING_USERS_SQL),
    (reportjobs.report_user_total, searchsql.REPORT_USER_TOTAL_SQL),
    (cdcjobs.cdc_route, cdcsql.CDC_ROUTE_SQL),
    (cdcjobs.order_enriched, cdcsql.ORDER_ENRICHED_SQL),
    (reportjobs.daily_kpis, logsql.DAILY_KPIS_SQL),
    (daujobs.dau_reenrich, logsql.DAU_REENRICH_SQL),
    (sinkjobs.sink_upsert_replay, searchsql.SINK_UPSERT_REPLAY_SQL),
    (sinkjobs.sink_append, searchsql.SINK_APPEND_SQL),
]


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, query, sql):
    for folder in _folders(data_root):
        spark_only, duck_only = diff(query(spark, folder), folder, sql, json_cols=("err", "data"))
        assert not spark_only and not duck_only, (folder, list(spark_only)[:3], list(duck_only)[:3])
