"""Item search, paging, statistics, the batch search and keyed against append sinks."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from emporia.operators import search
from emporia.plans import inputs
from emporia.plans.cdcjobs import wide_table
from emporia.sources import sinks, tables

DAY = dt.date(2025, 3, 15)
WIDE_SCHEMA = ("detail_id bigint, order_id bigint, sku_name string, create_date date, "
               "create_time timestamp, order_price decimal(16,2), province_name string, sku_num bigint, "
               "total_amount decimal(16,2), user_age int, user_gender string, "
               "split_total_amount decimal(16,2)")


def _wide(spark, rows):
    return spark.createDataFrame(rows, WIDE_SCHEMA)


def _row(i, name, age=None, gender=None, amount="1.00", day=DAY, secs=0):
    t = dt.datetime.combine(day, dt.time(0)) + dt.timedelta(seconds=secs)
    return (i, i, name, day, t, decimal.Decimal("1.00"), "P", 1, decimal.Decimal("9.00"), age, gender,
            decimal.Decimal(amount))


def test_paging_is_stable_and_complete(spark):
    rows = [_row(i, "小米10 Pro手机", secs=i // 3) for i in range(45)]
    wide = _wide(spark, rows)
    m = search.matching_lines(wide, DAY, "手机 小米")
    pages = [search.detail_page(m, p, 20).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [20, 20, 5, 0]
    ids = [r["detail_id"] for p in pages for r in p]
    assert sorted(ids) == list(range(45)) and len(set(ids)) == 45
    want = sorted(range(45), key=lambda i: (-(i // 3), i))
    assert ids == want
    assert [r["row_no"] for r in pages[1]] == list(range(21, 41))
    assert search.detail_total(m).first()["total"] == 45
    assert search.detail_page(m, 0, 20).count() == 0


def test_gender_and_age_statistics(spark):
    rows = [_row(1, "a b", 19, "F", "1.00"), _row(2, "a b", 20, "M", "2.00"),
            _row(3, "a b", 29, "X", "3.00"), _row(4, "a b", 30, None, "4.00"),
            _row(5, "a c", 40, "F", "100.00")]
    m = search.matching_lines(_wide(spark, rows), DAY, "B A")
    genders = {r["label"]: str(r["amount"]) for r in search.stats_gender(m).collect()}
    assert genders == {"女": "1.00", "男": "5.00"}
    bands = [(r["band_no"], str(r["amount"])) for r in search.stats_age(m).collect()]
    assert bands == [(1, "1.00"), (2, "5.00"), (3, "4.00")]
    empty = search.matching_lines(_wide(spark, rows), DAY, "nothing")
    assert [str(r["amount"]) for r in search.stats_age(empty).collect()] == ["0.00"] * 3
    by_age = [(r["value"], r["lines"]) for r in search.stats_by_field(m, "user_age").collect()]
    assert by_age == [("19", 1), ("20", 1), ("29", 1), ("30", 1)]
    try:
        search.stats_by_field(m, "city")
    except ValueError:
        pass
    else:
        raise AssertionError("an unknown field must raise")


def _brute_tokens(s):
    if s is None:
        return None
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", s.lower())


def test_search_batch_matches_per_request_answers(spark, sf001):
    wide = inputs.order_wide(spark, sf001).cache()
    lines = wide.select("create_date", "sku_name", "split_total_amount").collect()
    reqs = tables.item_searches(spark, sf001)
    got = {r["search_id"]: r for r in search.search_batch(reqs, wide).collect()}
    for q in reqs.collect():
        day = None
        if q["search_date"] and re.fullmatch(r"\d{4}-\d{2}-\d{2}", q["search_date"]):
            try:
                day = dt.date.fromisoformat(q["search_date"])
            except ValueError:
                day = None
        toks = set(_brute_tokens(q["keyword"]) or [])
        hits = [ln for ln in lines if day is not None and toks and ln["create_date"] == day
                and toks <= set(_brute_tokens(ln["sku_name"]) or [])]
        total = len(hits)
        amount = sum((h["split_total_amount"] or 0 for h in hits), decimal.Decimal("0.00"))
        g = got[q["search_id"]]
        assert (g["total"], g["amount"]) == (total, amount), q
        page_no = 1 if q["page_no"] is None else q["page_no"]
        if page_no < 1:
            want = 0
        elif q["page_size"] is None:
            want = None
        else:
            want = min(q["page_size"], max(0, total - (page_no - 1) * q["page_size"]))
        assert g["page_rows"] == want, q
    wide.unpersist()


def test_keyed_replay_and_append(spark, scratch):
    rows = _wide(spark, [_row(i, "x") for i in range(5)]).selectExpr(
        "*", "1L as line_offset", "1L as header_offset")
    table = wide_table(f"{scratch}/keyed")
    table.write_batch(rows, 3)
    table.write_batch(rows, 3)
    copies = {r["copies"] for r in sinks.copies_per_key(table.stored(spark), "create_date", "detail_id").collect()}
    assert copies == {1} and table.current(spark).count() == 5
    sinks.append(rows, f"{scratch}/append", "create_date")
    sinks.append(rows, f"{scratch}/append", "create_date")
    copies = {r["copies"] for r in sinks.copies_per_key(
        spark.read.parquet(f"{scratch}/append"), "create_date", "detail_id").collect()}
    assert copies == {2}


def test_messages_omit_nulls(spark):
    df = spark.createDataFrame([("m1", None, 5)], "mid string, page_id string, ts bigint")
    msg = sinks.to_messages(df, "mid").first()
    assert msg["key"] == "m1" and msg["value"] == '{"mid":"m1","ts":5}'


def test_stats_batch_answers_by_stat_field(spark):
    wide = _wide(spark, [_row(1, "a b", 19, "F", "1.00"), _row(2, "a b", 20, "M", "2.00"),
                         _row(3, "a b c", 30, "X", "3.00"), _row(4, "b", 30, None, "4.00")])
    day = str(DAY)
    requests = spark.createDataFrame([
        (1, None, day, "B a", 1, 20, "gender"), (2, None, day, "b", 9, 20, "age"), (3, None, day, "c", 1, 20, "gender"),
        (4, None, day, "none", 1, 20, "age"), (5, None, day, "none", 1, 20, "gender"), (6, None, day, "a", 1, 20, "Age"),
        (7, None, "2025-3-15", "a", 1, 20, "age"), (8, None, day, None, 1, 20, None),
    ], tables.SCHEMAS["item_searches"])
    got = {(r["search_id"], r["label"]): str(r["amount"]) for r in search.stats_batch(requests, wide).collect()}
    bands = [label for _, label in search.AGE_BANDS]
    want = {(1, "女"): "1.00", (1, "男"): "5.00", (3, "男"): "3.00"}
    want |= dict(zip([(2, b) for b in bands], ["1.00", "2.00", "7.00"]))
    want |= {(i, b): "0.00" for i in (4, 7) for b in bands}
    assert got == want
