"""Reports and daily actives on a few rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporia.operators import dau, reports
from helpers import ms

D1, D2, D3, D4 = (dt.date(2025, 3, day) for day in (1, 2, 3, 4))
START = D1


@pytest.fixture(scope="module")
def pages(spark):
    """Views of four days; the second has none.  One row has no device, one no channel, one no user."""
    rows = [
        (D1, "a", "1", "web", "7", "home"), (D1, "a", "1", "web", "7", "good_detail"), (D1, "b", "0", "app", "", "home"),
        (D1, None, "1", "app", None, "home"), (D3, "a", "0", "web", "7", "cart"), (D3, "c", None, None, "8", "good_detail"),
        (D3, "c", "1", "app", "8", "payment"), (D3, "", "0", "app", "9", "home"),
    ]
    return spark.createDataFrame(rows, "dt date, mid string, is_new string, channel string, user_id string, page_id string")


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        (D1, "a", "1", "web", 2, 1000, False), (D1, "b", "0", "app", 1, 0, True), (D3, "a", "0", "web", 1, 500, True),
        (D3, "b", None, "app", 4, 2500, False), (D3, "c", "1", None, 1, 30, True), (D4, "a", "1", "web", 9, 9, False),
    ]
    return spark.createDataFrame(
        rows, "dt date, mid string, is_new string, channel string, pages bigint, duration_ms bigint, bounce boolean")


@pytest.fixture(scope="module")
def wide(spark):
    """Order 1 has two lines; order 3 has no user and no province; order 5 is later than the window."""
    rows = [
        (1, 7, 101, "10.10", D1, "north"), (1, 7, 102, "0.05", D1, "north"), (2, 8, 101, "5.00", D3, "south"),
        (3, None, 103, None, D3, None), (4, 7, 104, "5.15", D3, "north"), (5, 9, 101, "99.00", D4, "south"),
    ]
    rows = [(o, u, s, a and Decimal(a), d, p) for o, u, s, a, d, p in rows]
    return spark.createDataFrame(
        rows, "order_id bigint, user_id bigint, sku_id bigint, split_total_amount decimal(16,2), create_date date, province_name string")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_views_and_visitors_per_day_with_an_empty_day(pages):
    assert sorted(rows_of(reports.pv_daily(pages, START, 3))) == [(D1, 4), (D2, 0), (D3, 4)]
    assert sorted(rows_of(reports.uv_daily(pages, START, 3))) == [(D1, 2), (D2, 0), (D3, 3)]


def test_window_totals(pages):
    # Devices a, b, c and the one with an empty name; new at least once: a and c.
    assert rows_of(reports.visit_total(pages)) == [(8, 4, 2)]
    assert rows_of(reports.visit_total(pages.where("false"))) == [(0, 0, 0)]


def test_channels(pages, sessions):
    assert dict(rows_of(reports.channel_pv(pages))) == {"web": 3, "app": 4}
    window = reports.sessions_in_window(sessions, D1, D3)
    assert sorted(rows_of(reports.channel_bounce(window))) == [("app", 2, 1, 0.5), ("web", 2, 1, 0.5)]


def test_new_and_returning_visitors(sessions):
    window = reports.sessions_in_window(sessions, D1, D3)
    found = {r[0]: r[1:] for r in rows_of(reports.new_vs_returning(window))}
    # New: 2 views of 1000 ms, 1 view of 30 ms.  Old: 1, 1 and 4 views, where the flag is 0 or missing.
    assert found == {"new": (2, 3, 2, 0.5, 515.0, 1.5), "old": (3, 6, 2, pytest.approx(2 / 3), 1000.0, 2.0)}


def test_funnel_counts_users_once_per_stage(pages):
    assert rows_of(reports.funnel(pages)) == [(1, "home", 2), (2, "good_detail", 2), (3, "cart", 1), (4, "trade", 0), (5, "payment", 1)]


def test_order_totals_and_areas(wide):
    window = reports.orders_in_window(wide, D1, D3)
    assert rows_of(reports.order_total(window)) == [(4, Decimal("20.30"), 2)]
    assert rows_of(reports.order_total(wide.where("false"))) == [(0, Decimal("0.00"), 0)]
    assert dict(rows_of(reports.orders_by_area(window))) == {"north": 2, "south": 1}


def test_categories_products_and_ties(spark, wide):
    skus = spark.createDataFrame([(101, "phones"), (102, "cases"), (103, "cables"), (104, None)], "id bigint, name string")
    named = reports.with_sku(reports.orders_in_window(wide, D1, D3), skus, "name")
    # Orders: phones 1 and 2, cases 1, cables 3; equal counts go by name.
    assert rows_of(reports.category_share(named, 2)) == [(1, "phones", 2), (2, "cables", 1), (3, "other", 1)]
    assert rows_of(reports.category_share(named, 3)) == [(1, "phones", 2), (2, "cables", 1), (3, "cases", 1)]
    assert rows_of(reports.top_by_amount(named, 2)) == [(1, "phones", Decimal("15.10")), (2, "cases", Decimal("0.05"))]
    assert rows_of(reports.category_share(named.where("false"), 3)) == []


def test_buyers_among_users(spark, wide):
    users = spark.createDataFrame([(7, D1), (8, D3), (9, D4), (10, D2), (11, None)], "id bigint, reg_date date")
    window = reports.orders_in_window(wide, D3, D3)
    assert rows_of(reports.paying_users(users, window, D3)) == [(2, 1)]
    # Spend of the window 10.15 by two buyers; user 7 bought before, user 8 first on that day.
    found = reports.user_total(users, wide, D3, D3).first()
    assert tuple(found) == (3, 1, 2, 1, pytest.approx(10.15 / 2))
    assert reports.user_total(users, wide, D2, D2).first().pct is None


def test_daily_figures_join_traffic_and_sales(pages, wide):
    entries = pages.where("mid is not null").select("dt", "mid").distinct()
    assert sorted(rows_of(reports.daily_kpis(pages, entries, wide))) == [
        (D1, 4, 2, 2, 1, Decimal("10.15"), 1), (D3, 4, 3, 3, 3, Decimal("10.15"), 2), (D4, 0, 0, 0, 1, Decimal("99.00"), 1)]


ENTRIES = ("log_partition int, log_offset bigint, mid string, ts bigint, page_id string, last_page_id string, user_id string")


def test_first_entry_of_a_device_and_day(spark):
    rows = [
        (0, 5, "a", ms(2025, 3, 2, 9), "home", None, "7"), (0, 1, "a", ms(2025, 3, 2, 9), "cart", None, "8"),
        (1, 1, "a", ms(2025, 3, 2, 9), "cart", None, "9"), (0, 9, "a", ms(2025, 3, 2, 9), None, None, "6"),
        (0, 2, "a", ms(2025, 3, 1, 23, 59), "home", None, "7"), (0, 3, "b", ms(2025, 3, 2, 0), "home", None, None),
        (0, 3, "b", ms(2025, 3, 2, 0), "home", None, None), (0, 4, None, ms(2025, 3, 2), "home", None, "7"),
        (0, 6, "c", None, "home", None, "7"), (0, 7, "c", ms(2025, 3, 2, 23), "home", None, "7"),
    ]
    first = dau.first_entries(spark.createDataFrame(rows, ENTRIES), payload=["user_id"])
    # Equal times go to the smallest page, then to the first record; a missing page comes last.
    assert sorted((r.dt, r.mid, r.hr, r.page_id, r.user_id) for r in first.collect()) == [
        (D1, "a", "23", "home", "7"), (D2, "a", "09", "cart", "8"), (D2, "b", "00", "home", None), (D2, "c", "23", "home", "7")]
    assert rows_of(dau.total_for_day(first, D2)) == [(D2, 3)] and rows_of(dau.total_for_day(first, D4)) == [(D4, 0)]
    assert dict(rows_of(dau.by_hour(first, "2025-03-02"))) == {"09": 1, "00": 1, "23": 1}
    hours = {r.hr: (r.today, r.yesterday, r.today_total) for r in dau.realtime(first, D2).collect()}
    assert len(hours) == 24 and hours["23"] == (1, 1, 3) and hours["09"] == (1, 0, 3) and hours["12"] == (0, 0, 3)
