"""Log split on hand-made records, including malformed and odd ones."""

from __future__ import annotations

import json

from helpers import common, topic
from emporia.operators import logs


def _split(spark, values):
    out = logs.split(logs.decode(topic(spark, values)))
    return {k: v.collect() for k, v in out.items()}


def test_page_with_actions_and_displays(spark):
    rec = {"common": common(), "page": {"page_id": "home", "during_time": 5},
           "actions": [{"action_id": "a", "item": "1", "item_type": "sku_id", "ts": 11},
                       {"action_id": "b", "item": "2", "item_tyep": "sku_id", "ts": 12}],
           "displays": [{"display_type": "query", "item": "1", "order": 1, "pos_id": 2},
                        {"query": "promotion", "item": "2", "order": "2", "pos_id": 3},
                        {"display_type": None, "query": "recommend", "item": "3"}],
           "ts": 10}
    out = _split(spark, [rec])
    assert len(out["page"]) == 1 and out["page"][0]["ts"] == 10
    acts = sorted(out["action"], key=lambda r: r["action_pos"])
    assert [a["ts"] for a in acts] == [11, 12]
    assert [a["action_item_type"] for a in acts] == ["sku_id", "sku_id"]
    disp = sorted(out["display"], key=lambda r: r["display_pos"])
    assert [d["display_type"] for d in disp] == ["query", "promotion", "recommend"]
    assert [d["ts"] for d in disp] == [10, 10, 10]
    assert disp[1]["display_order"] == 2


def test_error_routing_is_exclusive(spark):
    values = [
        {"common": common(), "page": {"page_id": "home"}, "err": {"error_code": 1}, "ts": 1},
        {"common": common(), "err": {}, "ts": 2},
        {"common": common(), "page": {"page_id": "cart"}, "err": None, "ts": 3},
        {"err": {"msg": "no common"}, "ts": 4},
    ]
    out = _split(spark, values)
    assert sorted(r["ts"] for r in out["error"]) == [1, 2, 4]
    assert [r["ts"] for r in out["page"]] == [3]
    assert {json.dumps(json.loads(r["err"]), sort_keys=True) for r in out["error"]} >= {"{}"}
    assert out["reject"] == []


def test_rejects_malformed_and_missing_common(spark):
    good = json.dumps({"common": common(), "page": {"page_id": "home"}, "ts": 1})
    values = [
        "{bad", good + " trailing", "﻿" + good, "[]", "null", "", None,
        json.dumps({"page": {"page_id": "home"}, "ts": 5}),
        "  " + good + "\n",
    ]
    out = _split(spark, values)
    reasons = sorted((r["log_offset"], r["reason"]) for r in out["reject"])
    assert reasons == [(0, "malformed"), (1, "malformed"), (2, "malformed"), (3, "malformed"),
                       (4, "malformed"), (5, "malformed"), (6, "malformed"), (7, "no_common")]
    assert [r["log_offset"] for r in out["page"]] == [8]
    kept = {r["log_offset"]: r["value"] for r in out["reject"]}
    assert kept[2] == "﻿" + good


def test_starts_with_and_without_page(spark):
    values = [
        {"common": common(), "start": {"entry": "icon", "loading_time": "120"}, "ts": 7},
        {"common": common(), "start": {"entry": "notice", "ts": 99}, "page": {"page_id": "home"},
         "ts": 8},
    ]
    out = _split(spark, values)
    starts = sorted(out["start"], key=lambda r: r["log_offset"])
    assert [s["ts"] for s in starts] == [7, 99]
    assert starts[0]["loading_time_ms"] == 120
    assert len(out["page"]) == 1


def test_numbers_as_strings_and_absent(spark):
    values = [{"common": common(), "page": {"page_id": "x", "during_time": "812"}, "ts": "1741"},
              {"common": common(), "page": {"page_id": "y", "during_time": "abc"}}]
    pages = sorted(_split(spark, values)["page"], key=lambda r: r["log_offset"])
    assert (pages[0]["during_time"], pages[0]["ts"]) == (812, 1741)
    assert (pages[1]["during_time"], pages[1]["ts"]) == (None, None)


def test_actions_need_a_page(spark):
    values = [{"common": common(), "actions": [{"action_id": "a", "ts": 1}], "ts": 1},
              {"common": common(), "page": {"page_id": "h"}, "actions": [], "ts": 2},
              {"common": common(), "page": {"page_id": "h"}, "actions": None, "ts": 3}]
    assert _split(spark, values)["action"] == []


def test_redeliveries_count_once_and_retries_count_again(spark):
    rec = {"common": common(), "page": {"page_id": "home"}, "ts": 1}
    raw = topic(spark, [rec, rec])
    again = topic(spark, [rec], start_offset=0)
    decoded = logs.decode(raw.unionByName(again))
    pages = logs.page_rows(decoded).collect()
    assert sorted(r["log_offset"] for r in pages) == [0, 1]


def test_session_entries_only_null_previous_page(spark):
    values = [{"common": common(), "page": {"page_id": "a", "last_page_id": None}, "ts": 1},
              {"common": common(), "page": {"page_id": "b", "last_page_id": ""}, "ts": 2},
              {"common": common(), "page": {"page_id": "c", "last_page_id": "home"}, "ts": 3},
              {"common": common(), "page": {"page_id": "d"}, "ts": 4}]
    pages = logs.page_rows(logs.decode(topic(spark, values)))
    assert sorted(r["page_id"] for r in logs.session_entries(pages).collect()) == ["a", "d"]


def test_copies_go_before_records_are_laid_out(spark):
    rec = {"common": common(), "page": {"page_id": "home"}, "displays": [{"item": "1", "order": "2"}, 5], "ts": "1"}
    raw = topic(spark, [rec, rec])
    once = logs.distinct_records(raw.unionByName(raw))
    # Records are dealt out by key before any task looks for copies.
    plan = once._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
    rows = logs.all_rows(logs.decode(once))
    assert sorted(r.display_order or 0 for r in logs.output_rows(rows, "display").collect()) == [0, 0, 2, 2]


def test_laid_out_rows_equal_the_single_outputs(spark):
    # Bodies made up for the test: numbers as text, padded or no numbers at all, and parts of a wrong kind.
    page = {"common": common(), "page": {"page_id": 1, "during_time": " 812"}, "ts": "17"}
    values = [page | {"actions": [{"item_tyep": "a", "ts": "5"}, None, {"ts": True}], "displays": {"order": 1}},
              page | {"displays": [{"query": "q", "order": 1.5, "pos_id": "x"}], "start": {"entry": "icon", "open_ad_id": "3"}},
              page | {"err": {}}, page | {"page": "home"}, {"common": common(), "start": {"ts": 4}}, {"page": {}, "ts": 1}, "[1]", None]
    decoded = logs.decode(topic(spark, values))
    rows = logs.all_rows(decoded)
    for name, single in logs.split(decoded).items():
        assert sorted(map(repr, logs.output_rows(rows, name).collect())) == sorted(map(repr, single.collect())), name
