"""Serving queries over stored tables equal the queries over the raw topics."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from emporia.plans import cdcjobs, daujobs, inputs, searchjobs, serving

DAY = dt.date(2025, 3, 15)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_serving_matches_raw_queries(spark, sf001, scratch):
    dau_table = daujobs.dau_store(f"{scratch}/dau")
    dau_table.write_batch(inputs.dau_rows(spark, sf001), 0)
    assert _bag(serving.dau_realtime(spark, f"{scratch}/dau", DAY)) == _bag(
        daujobs.dau_realtime(spark, sf001, DAY))
    assert _bag(serving.dau_total(spark, f"{scratch}/dau", DAY)) == _bag(
        daujobs.dau_total(spark, sf001, DAY))
    missing = serving.dau_total(spark, f"{scratch}/dau", dt.date(2030, 1, 1)).first()
    assert missing["total"] == 0

    wide = cdcjobs.wide_table(f"{scratch}/wide")
    wide.write_batch(inputs.order_wide(spark, sf001), 0)
    for kw in ["青岚 手机", "Pro", "蓝牙耳机"]:
        assert _bag(serving.item_detail_page(spark, f"{scratch}/wide", DAY, kw)) == _bag(
            searchjobs.item_detail_page(spark, sf001, DAY, kw))
        assert _bag(serving.item_stats(spark, f"{scratch}/wide", DAY, kw, "age")) == _bag(
            searchjobs.item_stats_age(spark, sf001, DAY, kw))
