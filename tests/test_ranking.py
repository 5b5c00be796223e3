"""Ranked search from the stored index against a scoring of every line."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from emporia.functions.tokens import tokens
from emporia.operators import ranking, search
from emporia.plans import searchjobs
from emporia.sources import tables

DAY = dt.date(2025, 3, 15)
WORDS = ["pro", "phone", "case", "red", "blue", "mini", "max", "手", "机"]


def lines(seed, count):
    chooser = random.Random(seed)
    names = [" ".join(chooser.choices(WORDS, k=chooser.randint(1, 6))) for _ in range(25)] + [None, "--", "PRO phone pro"]
    start = dt.datetime(2025, 3, 14, 22, tzinfo=dt.timezone.utc)
    return [(start.date() + dt.timedelta(days=chooser.randint(0, 1)), start + dt.timedelta(minutes=chooser.randint(0, 300)),
             n, chooser.choice(names)) for n in range(count)]


def by_every_line(sold, day, keyword, page_no, page_size):
    split = lambda text: [t for word in (text or "").lower().replace("手", " 手 ").replace("机", " 机 ").replace("-", " ").split() for t in [word]]
    held = [(split(name), at, n) for d, at, n, name in sold if d == day and split(name)]
    wanted = sorted(set(split(keyword)))
    if not held or not wanted or page_size is None:
        return []
    mean, found = sum(len(t) for t, *_ in held) / len(held), []
    counts = {t: sum(t in name for name, *_ in held) for t in wanted}
    for name, at, n in held:
        if set(wanted) <= set(name):
            score = sum(math.log(1 + (len(held) - counts[t] + 0.5) / (counts[t] + 0.5)) * 2.2 * name.count(t)
                        / (name.count(t) + 1.2 * (0.25 + 0.75 * len(name) / mean)) for t in wanted)
            found.append((-round(score, 6), -at.timestamp(), n, score))
    found.sort()
    page_no = 1 if page_no is None else page_no
    first = (page_no - 1) * page_size
    return [] if page_no < 1 else [(first + k, n, round(s, 9)) for k, (_, _, n, s) in enumerate(found[first:first + page_size], 1)]


def test_pages_equal_a_scoring_of_every_line(spark, scratch):
    sold = lines(1, 900)
    wide = spark.createDataFrame(sold, "create_date date, create_time timestamp, detail_id bigint, sku_name string")
    wide = wide.withColumn("create_time", F.col("create_time"))
    requests = [("pro", 1, 20), ("pro", 3, 50), ("Phone 手机", None, 10), ("red blue", 2, 5), ("none pro", 1, 9), (None, 1, 9),
                ("", 1, 9), ("case", 0, 9), ("case", 1, None), ("mini", 1, 10_000), ("mini", 10**9, 10**9), ("PRO", 1, 3), ("case case", 1, 0)]
    rows = [(n, None, str(DAY), keyword, page, size, None) for n, (keyword, page, size) in enumerate(requests)]
    rows += [(100, None, "2025-3-15", "pro", 1, 9, None), (101, None, "2030-01-01", "pro", 1, 9, None)]
    searchjobs.store_index(wide, scratch)
    postings, held = ranking.read_index(spark, scratch)
    for block in (7, 1000):
        numbered = held.withColumn("block", F.floor(F.col("place") / block))
        found = ranking.answer(spark.createDataFrame(rows, tables.SCHEMAS["item_searches"]), postings, numbered, block)
        got = sorted((r.search_id, r.row_no, r.detail_id, round(r.score, 9)) for r in found.collect())
        assert got == [(n, *row) for n, (keyword, page, size) in enumerate(requests)
                       for row in by_every_line(sold, DAY, keyword, page, size)]


def test_a_search_reads_only_the_parts_of_its_tokens(spark, scratch):
    wide = spark.createDataFrame(lines(2, 300), "create_date date, create_time timestamp, detail_id bigint, sku_name string")
    searchjobs.store_index(wide, scratch)
    names = ranking.matching_names(ranking.read_index(spark, scratch)[0], DAY, "Pro red")
    plan = names._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):].split("PushedFilters")[0]
    assert "create_date" in filters and "exists(array_sort([pro,red]" in filters  # the plan's text is cut before "part"
    expected = search.matching_lines(wide, DAY, "Pro red").where(F.size(tokens(F.col("sku_name"))) > 0)
    assert {r.sku_name for r in names.collect()} == {r.sku_name for r in expected.collect()}


def test_ranked_search_counts_what_the_batch_search_counts(spark, sf0001):
    pages = searchjobs.item_search_ranked(spark, sf0001).groupBy("search_id").agg(F.count("*").alias("n"))
    counts = searchjobs.item_search_batch(spark, sf0001).select("search_id", F.coalesce("page_rows", F.lit(0)).alias("page_rows"))
    both = counts.join(pages, "search_id", "left").select("page_rows", F.coalesce("n", F.lit(0)).alias("n")).collect()
    assert both and all(r.page_rows == r.n for r in both) and any(r.n for r in both)
