"""As-of enrichment, audience sketches and page sequences against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from emporia.operators import audience, sessions, temporal
from emporia.plans import cdcjobs, inputs, reportjobs

T0 = dt.datetime(2025, 3, 1)
HISTORY = "id bigint, log_offset bigint, valid_from timestamp, valid_to timestamp, name string"


def test_as_of_takes_the_version_of_the_facts_own_time(spark):
    chooser, versions, facts = random.Random(4), [], []
    for key in range(6):
        at, offset = T0, 0
        for _ in range(chooser.randint(0, 12)):
            end = at + dt.timedelta(minutes=chooser.choice([0, 1, 30, 600]))
            offset += 1
            gone = chooser.random() < 0.2  # deleted: nothing holds until the next version
            versions.append((key, offset, at, end, f"{key}-{offset}"))
            at = end + dt.timedelta(minutes=7 * gone)
        if chooser.random() < 0.7:
            versions.append((key, offset + 1, at, None, None if key == 3 else f"{key}-last"))
    for n in range(400):
        facts.append((n, chooser.choice([None, 0, 1, 2, 3, 4, 5, 99]), T0 + dt.timedelta(minutes=chooser.randint(-60, 3000))))
    facts += [(1000, 1, None), (1001, 0, T0), (1001, 0, T0)]

    def expected(key, at):
        held = [v for v in versions if v[0] == key and at is not None and v[2] <= at and (v[3] is None or at < v[3])]
        assert len(held) < 2
        return held[0][4] if held else None

    rows = spark.createDataFrame(facts, "n bigint, ref bigint, at timestamp")
    history = spark.createDataFrame(versions, HISTORY)
    for stretch in (60, 3600, 10**9):
        found = temporal.as_of(rows, "ref", "at", history, ["name"], stretch).collect()
        assert Counter((r.n, r.name) for r in found) == Counter((n, expected(k, at)) for n, k, at in facts)


def test_a_late_order_gets_the_values_of_its_own_time(spark):
    history = [("sku_info", 1, 1, {"price": 10, "tm_name": "old"}, T0, T0 + dt.timedelta(days=5)),
               ("sku_info", 1, 2, {"price": "12.50", "tm_name": "new"}, T0 + dt.timedelta(days=5), None),
               ("user_info", 7, 1, {"user_level": 1, "gender": "F", "birthday": "2000-03-04"}, T0, None)]
    history = spark.createDataFrame([(t, i, o, json.dumps(d), a, b) for t, i, o, d, a, b in history],
                                    "table_name string, id bigint, log_offset bigint, data string, valid_from timestamp, valid_to timestamp")
    wide = spark.createDataFrame([(1, 1, 7, T0 + dt.timedelta(days=1)), (2, 1, 7, T0 + dt.timedelta(days=5)),
                                  (3, 2, None, T0), (4, 1, 7, T0 - dt.timedelta(seconds=1))],
                                 "detail_id bigint, sku_id bigint, user_id bigint, create_time timestamp")
    found = {r.detail_id: (str(r.list_price), r.tm_name, r.user_level, r.user_gender, r.user_age)
             for r in temporal.order_attributes(wide, history).collect()}
    assert found == {1: ("10.00", "old", "1", "F", 24), 2: ("12.50", "new", "1", "F", 25),
                     3: ("None", None, None, None, None), 4: ("None", None, None, None, None)}


def test_every_order_line_keeps_its_row(spark, sf0001):
    found = cdcjobs.order_wide_as_of(spark, sf0001).cache()
    assert Counter(r.detail_id for r in found.select("detail_id").collect()) == Counter(
        r.detail_id for r in inputs.order_wide(spark, sf0001).select("detail_id").collect())
    assert found.where("list_price is not null and user_level is not null").count() > 0
    found.unpersist()


def exact_audience(visits, purchases, end, days):
    start = end - dt.timedelta(days=days - 1)
    inside = lambda rows: {u for u, d in rows if start <= d <= end}
    seen, bought = inside(visits), inside(purchases)
    before = {u for u, d in visits if d < start}
    return len(seen), len(bought), len(seen & bought), len(seen - bought), len(seen & before)


@pytest.mark.parametrize("users, tolerance", [(40, 0), (60_000, 0.05)])
def test_audience_of_any_window(spark, users, tolerance):
    chooser, day0 = random.Random(users), dt.date(2025, 3, 1)
    dates = [day0 + dt.timedelta(days=n) for n in (0, 1, 2, 6, 9, 40)] + [dt.date(1970, 1, 1)]
    pick = lambda n: [(chooser.randrange(users), chooser.choice(dates)) for _ in range(n)]
    visits, purchases = pick(users * 2), pick(users // 2) + [(3, dt.date(2025, 5, 1))]
    ms = lambda d: int(dt.datetime(d.year, d.month, d.day, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    pages = spark.createDataFrame([(str(u), ms(d)) for u, d in visits] + [("x", ms(day0)), (None, ms(day0)), ("1", None)],
                                  "user_id string, ts bigint")
    wide = spark.createDataFrame(purchases + [(None, day0)], "user_id bigint, create_date date")
    found = {(r.end_dt, r.days): tuple(r)[2:] for r in audience.windows(audience.daily_sketches(pages, wide)).collect()}
    assert set(found) == {(d, n) for d in [*dates, dt.date(2025, 5, 1)] for n in (1, 7, 30)}
    for (end, days), estimates in found.items():
        exact = exact_audience(visits, purchases, end, days)
        for estimate, true in zip(estimates, exact, strict=True):
            assert abs(estimate - true) <= tolerance * max(exact[0] + exact[1], users * (tolerance > 0)), (end, days)


def test_audience_query_on_the_tables(spark, sf0001):
    rows = reportjobs.report_audience_sketch(spark, sf0001).collect()
    assert rows and all(r.visiting_buyers + r.non_buyers == r.visitors for r in rows)


def test_common_page_sequences(spark):
    chooser = random.Random(8)
    lists = [chooser.choices("abcd", k=chooser.randint(0, 7)) for _ in range(150)] + [["a"] * 7] * 3
    rows = spark.createDataFrame([([[p] for p in pages],) for pages in lists], "pages array<array<string>>")
    counts = Counter(s for pages in lists for s in {s for k in range(2, 8) for s in combinations(pages, k)})
    for percent in (2, 30, 100):
        found = {tuple(r.pages): (r.sessions, round(r.share, 9)) for r in sessions.common_sequences(rows, percent).collect()}
        assert found == {s: (n, round(n / len(lists), 9)) for s, n in counts.items() if 100 * n >= percent * len(lists)}


def test_pages_of_a_session_are_in_order(spark):
    views = [("m", 1, None, "home"), ("m", 2, "home", "list"), ("m", 2, "home", None), ("m", 900_000, "list", "cart"),
             ("m", 900_001, None, "home"), ("n", 5, "x", "lost")]
    rows = spark.createDataFrame([(0, n, *v) for n, v in enumerate(views)],
                                 "log_partition int, log_offset bigint, mid string, ts bigint, last_page_id string, page_id string")
    found = sessions.page_lists(rows.withColumn("during_time", F.lit(1)), bucket_ms=1000).collect()
    assert sorted([p[0] for p in r.pages] for r in found) == [["home"], ["home", "list", "cart"]]
