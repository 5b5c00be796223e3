"""Sessions and page paths against a brute-force walk over each device's views."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from emporia.operators import logs, sessions
from emporia.sources import tables


def brute_sessions(rows):
    by_mid = defaultdict(list)
    for r in rows:
        by_mid[r["mid"]].append(r)
    out, steps = {}, []
    for views in by_mid.values():
        views.sort(key=lambda r: (r["ts"], r["log_partition"], r["log_offset"]))
        cur = None
        for i, v in enumerate(views):
            if v["last_page_id"] is None:
                cur = (v["log_partition"], v["log_offset"])
                out[cur] = dict(mid=v["mid"], start=v["ts"], pages=0, dur=0, last=v["ts"],
                                channel=v["channel"])
            if cur is None:
                continue
            s = out[cur]
            s["pages"] += 1
            s["dur"] += v["during_time"] or 0
            s["last"] = v["ts"]
            if i + 1 < len(views) and views[i + 1]["last_page_id"] is not None:
                steps.append((s["start"], v["page_id"], views[i + 1]["page_id"]))
    return out, steps


def _views(spark, folder):
    pages = logs.page_rows(logs.decode(tables.app_log(spark, folder)))
    return pages.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())


def test_sessions_match_brute_force_with_small_buckets(spark, sf001):
    views = _views(spark, sf001).cache()
    expected, steps = brute_sessions(views.collect())
    for bucket in (60_000, sessions.BUCKET_MS):
        got = {(r["log_partition"], r["log_offset"]): r
               for r in sessions.sessions(views, bucket_ms=bucket).collect()}
        assert set(got) == set(expected)
        for key, e in expected.items():
            g = got[key]
            assert (g["pages"], g["duration_ms"], g["last_ts"], g["session_start"], g["channel"]) == (
                e["pages"], e["dur"], e["last"], e["start"], e["channel"])
            assert g["bounce"] == (e["pages"] == 1)
    start, end = dt.date(2025, 3, 24), dt.date(2025, 3, 30)

    def in_window(ms):
        d = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
        return start <= d <= end

    want = Counter((a, b) for s, a, b in steps if in_window(s) and a is not None and b is not None)
    got = {(r["source"], r["target"]): r["value"]
           for r in sessions.page_steps(views, start, end, bucket_ms=60_000).collect()}
    assert got == dict(want)
    views.unpersist()


def test_sessions_read_stored_views_not_the_log(spark, sf0001):
    from emporia.plans import logjobs

    built = logjobs.sessions_build(spark, sf0001)
    assert built.count() > 0
    assert not [f for f in built.inputFiles() if "app_log" in f]
