"""Behaviour-log split: decode app-log records and fan them out five ways.

A record is one row of the behaviour-log topic.  It is decoded once into a
variant, classified, and projected into typed outputs:

* errors   -- records whose ``err`` is set (even ``{}``); they go nowhere else
* pages    -- non-error records with a ``page`` object
* actions  -- one row per element of ``actions`` on a page record, own ``ts``
* displays -- one row per element of ``displays`` on a page record, record ``ts``
* starts   -- non-error records with a ``start`` object, page or not
* rejects  -- bodies that are not one JSON object (``malformed``), and
              non-error records without a ``common`` object (``no_common``)

Re-deliveries share (log_partition, log_offset) and are identical, so every
output drops duplicates on its own key after projecting its narrow columns:
the shuffle carries only what the output keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.jsonpath import (
    get,
    get_array,
    get_typed,
    get_variant,
    is_object,
    is_present,
    number,
    rows_where,
    to_json_text,
    with_parsed,
)

RECORD_KEY = ["log_partition", "log_offset"]

# Output column name -> field of ``common``.
COMMON_FIELDS = [
    ("mid", "mid"),
    ("user_id", "uid"),
    ("province_id", "ar"),
    ("channel", "ch"),
    ("is_new", "is_new"),
    ("model", "md"),
    ("operate_system", "os"),
    ("version_code", "vc"),
]
COMMON_COLUMNS = [name for name, _ in COMMON_FIELDS]
PAGE_COLUMNS = ["page_id", "last_page_id", "page_item", "page_item_type", "during_time"]
PAGE_ROW_COLUMNS = RECORD_KEY + COMMON_COLUMNS + PAGE_COLUMNS + ["ts"]

# The fields that most outputs share, read in one pass; numbers are read as text too.
HEAD = (f"struct<common: struct<{', '.join(f'{field}: string' for _, field in COMMON_FIELDS)}>, "
        "page: struct<page_id: string, last_page_id: string, item: string, item_type: string, during_time: string>, "
        "ts: string>")
HEAD_NUMBERS = "struct<page: struct<during_time: bigint>, ts: bigint>"
# The fields of each part of a record that gives a row of its own.
PARTS = {
    "action": "struct<action_id: string, item: string, item_type: string, item_tyep: string, ts: string>",
    "action_numbers": "struct<ts: bigint>",
    "display": "struct<display_type: string, query: string, item: string, item_type: string, order: string, pos_id: string>",
    "display_numbers": "struct<order: bigint, pos_id: bigint>",
    "start": ("struct<entry: string, open_ad_id: string, loading_time: string, open_ad_ms: string, "
              "open_ad_skip_ms: string, ts: string>"),
    "start_numbers": ("struct<open_ad_id: bigint, loading_time: bigint, open_ad_ms: bigint, open_ad_skip_ms: bigint, "
                      "ts: bigint>"),
    "err": "string",
    "value": "string",
}

# Columns of every output, and all of them with their types.
OUTPUT_COLUMNS = {
    "error": [*RECORD_KEY, "mid", "ts", "err"],
    "page": PAGE_ROW_COLUMNS,
    "action": [*RECORD_KEY, "action_pos", *COMMON_COLUMNS, *PAGE_COLUMNS,
               "action_id", "action_item", "action_item_type", "ts"],
    "display": [*RECORD_KEY, "display_pos", *COMMON_COLUMNS, *PAGE_COLUMNS, "display_type", "display_item",
                "display_item_type", "display_order", "display_pos_id", "ts"],
    "start": [*RECORD_KEY, *COMMON_COLUMNS, "entry", "open_ad_id", "loading_time_ms", "open_ad_ms",
              "open_ad_skip_ms", "ts"],
    "reject": [*RECORD_KEY, "reason", "value"],
}
OUTPUTS = list(OUTPUT_COLUMNS)
OUTPUT_TYPES = {name: "string" for columns in OUTPUT_COLUMNS.values() for name in columns} | {
    "log_partition": "int", "log_offset": "bigint", "action_pos": "int", "display_pos": "int",
    **{name: "bigint" for name in ("during_time", "ts", "display_order", "display_pos_id", "open_ad_id",
                                   "loading_time_ms", "open_ad_ms", "open_ad_skip_ms")},
}
OUTPUT_KEY = ["output", *RECORD_KEY, "action_pos", "display_pos"]


def decode(raw: DataFrame) -> DataFrame:
    """Parse each record body once and classify it.

    Adds ``rec`` (the body as a variant object, null when malformed), its fields that most
    outputs share (``head``, and ``head_numbers`` for those that are numbers) and the flags
    ``has_err``, ``has_common``, ``has_page`` and ``has_start``.
    """
    rec = F.col("rec")
    parsed = with_parsed(raw.select(*RECORD_KEY, "arrived_at", "value"))
    read = parsed.select("*", get_typed(rec, HEAD).alias("head"), get_typed(rec, HEAD_NUMBERS).alias("head_numbers"))
    return read.select(
        "*",
        is_present(rec, "$.err").alias("has_err"),
        F.col("head.common").isNotNull().alias("has_common"),
        F.col("head.page").isNotNull().alias("has_page"),
        is_object(rec, "$.start").alias("has_start"),
    )


def _common() -> list[Column]:
    return [F.col(f"head.common.{field}").alias(name) for name, field in COMMON_FIELDS]


def _page() -> list[Column]:
    return [
        F.col("head.page.page_id").alias("page_id"),
        F.col("head.page.last_page_id").alias("last_page_id"),
        F.col("head.page.item").alias("page_item"),
        F.col("head.page.item_type").alias("page_item_type"),
        number(F.col("head.page.during_time"), F.col("head_numbers.page.during_time")).alias("during_time"),
    ]


def _ts() -> Column:
    return number(F.col("head.ts"), F.col("head_numbers.ts"))


def _keys() -> list[Column]:
    return [F.col(c) for c in RECORD_KEY]


def _usable() -> Column:
    return F.col("rec").isNotNull() & ~F.col("has_err") & F.col("has_common")


def _is_page() -> Column:
    return _usable() & F.col("has_page")


def page_rows(decoded: DataFrame, dedupe: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """One row per page-view record, with the envelope ``ts`` and the columns ``also`` of the record."""
    out = rows_where(decoded, _is_page(), [
        *_keys(), *_common(), *_page(), _ts().alias("ts"),
        *map(F.col, also),
    ])
    return out.dropDuplicates(RECORD_KEY) if dedupe else out


def action_rows(decoded: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per element of ``actions`` on page records, with the action's own ``ts``."""
    rec = F.col("rec")
    exploded = decoded.select(
        *RECORD_KEY, *_common(), *_page(),
        F.posexplode(F.when(_is_page(), get_array(rec, "$.actions"))).alias("pos", "el"),
    )
    el = F.col("el")
    out = exploded.select(
        *RECORD_KEY,
        (F.col("pos") + 1).cast("int").alias("action_pos"),
        *COMMON_COLUMNS, *PAGE_COLUMNS,
        get(el, "$.action_id").alias("action_id"),
        get(el, "$.item").alias("action_item"),
        F.coalesce(get(el, "$.item_type"), get(el, "$.item_tyep")).alias("action_item_type"),
        get(el, "$.ts", "bigint").alias("ts"),
    )
    return out.dropDuplicates(RECORD_KEY + ["action_pos"]) if dedupe else out


def display_rows(decoded: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per element of ``displays`` on page records, with the record's ``ts``."""
    rec = F.col("rec")
    exploded = decoded.select(
        *RECORD_KEY, *_common(), *_page(),
        _ts().alias("ts"),
        F.posexplode(F.when(_is_page(), get_array(rec, "$.displays"))).alias("pos", "el"),
    )
    el = F.col("el")
    out = exploded.select(
        *RECORD_KEY,
        (F.col("pos") + 1).cast("int").alias("display_pos"),
        *COMMON_COLUMNS, *PAGE_COLUMNS,
        F.coalesce(get(el, "$.display_type"), get(el, "$.query")).alias("display_type"),
        get(el, "$.item").alias("display_item"),
        get(el, "$.item_type").alias("display_item_type"),
        get(el, "$.order", "bigint").alias("display_order"),
        get(el, "$.pos_id", "bigint").alias("display_pos_id"),
        "ts",
    )
    return out.dropDuplicates(RECORD_KEY + ["display_pos"]) if dedupe else out


def start_rows(decoded: DataFrame) -> DataFrame:
    """One row per launch record; ``ts`` is the start object's own, else the envelope's."""
    rec = F.col("rec")
    return rows_where(decoded, _usable() & F.col("has_start"), [
        *_keys(), *_common(),
        get(rec, "$.start.entry").alias("entry"),
        get(rec, "$.start.open_ad_id", "bigint").alias("open_ad_id"),
        get(rec, "$.start.loading_time", "bigint").alias("loading_time_ms"),
        get(rec, "$.start.open_ad_ms", "bigint").alias("open_ad_ms"),
        get(rec, "$.start.open_ad_skip_ms", "bigint").alias("open_ad_skip_ms"),
        F.coalesce(get(rec, "$.start.ts", "bigint"), _ts()).alias("ts"),
    ]).dropDuplicates(RECORD_KEY)


def error_rows(decoded: DataFrame) -> DataFrame:
    """One row per error record; ``err`` serialised as JSON text."""
    rec = F.col("rec")
    return rows_where(decoded, F.col("rec").isNotNull() & F.col("has_err"), [
        *_keys(),
        F.col("head.common.mid").alias("mid"),
        _ts().alias("ts"),
        to_json_text(get_variant(rec, "$.err")).alias("err"),
    ]).dropDuplicates(RECORD_KEY)


def reject_rows(decoded: DataFrame) -> DataFrame:
    """Quarantined records with their reason and unchanged body text."""
    reason = (
        F.when(F.col("rec").isNull(), F.lit("malformed"))
        .when(~F.col("has_err") & ~F.col("has_common"), F.lit("no_common"))
    )
    return rows_where(decoded, reason.isNotNull(), [
        *_keys(), reason.alias("reason"), F.col("value"),
    ]).dropDuplicates(RECORD_KEY)


def session_entries(pages: DataFrame) -> DataFrame:
    """Page views that open a session: ``last_page_id`` is null ("" is not)."""
    return pages.where(F.col("last_page_id").isNull())


def split(decoded: DataFrame) -> dict[str, DataFrame]:
    """All six outputs of one decoded batch, by output name."""
    return {
        "error": error_rows(decoded),
        "page": page_rows(decoded),
        "action": action_rows(decoded),
        "display": display_rows(decoded),
        "start": start_rows(decoded),
        "reject": reject_rows(decoded),
    }


def distinct_records(raw: DataFrame) -> DataFrame:
    """The records without re-deliveries, which are copies of one another.

    Records are dealt out by key first, so that no task sorts a whole input file in order to
    find the copies within it.
    """
    return raw.repartition(*RECORD_KEY).dropDuplicates(RECORD_KEY)


def all_rows(decoded: DataFrame) -> DataFrame:
    """The rows of all outputs from one pass over the records.

    ``output`` names a row's output; columns of other outputs are null.  Re-deliveries are
    kept; ``distinct_records`` drops them where there is less to move.  A record is first
    cut into its parts, each read in one pass, and every part then gives one row.
    """
    rec = F.col("rec")

    def part(output: str, pos: Column | None = None, **fields: Column) -> Column:
        return F.struct(F.lit(output).alias("output"), (F.lit(None) if pos is None else pos + 1).cast("int").alias("pos"),
                        *[fields.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in PARTS.items()])

    def elements(output: str) -> Column:
        # The same array read twice: as text, and as numbers.
        read = {name: get_typed(rec, f"array<{PARTS[name]}>", f"$.{output}s") for name in (output, f"{output}_numbers")}
        both = F.arrays_zip(*[elements.alias(name) for name, elements in read.items()])
        return F.transform(both, lambda el, pos: part(output, pos, **{name: el[name] for name in read}))

    reason = F.when(rec.isNull(), F.lit("malformed")).when(~F.col("has_err") & ~F.col("has_common"), F.lit("no_common"))
    start = {name: get_typed(rec, PARTS[name], "$.start") for name in ("start", "start_numbers")}
    parts = F.array(
        F.when(_is_page(), F.array(part("page"))),
        F.when(_is_page(), elements("action")),
        F.when(_is_page(), elements("display")),
        F.when(_usable() & F.col("has_start"), F.array(part("start", **start))),
        F.when(rec.isNotNull() & F.col("has_err"), F.array(part("error", err=to_json_text(get_variant(rec, "$.err"))))),
        F.when(reason.isNotNull(), F.array(part("reject", value=F.col("value")))),
    )
    laid_out = decoded.select(
        *RECORD_KEY, reason.alias("reason"), *_common(), *_page(), _ts().alias("ts"),
        F.inline(F.flatten(F.array_compact(parts))))

    def of(part: str, field: str) -> Column:
        return number(F.col(f"{part}.{field}"), F.col(f"{part}_numbers.{field}"))

    output = F.col("output")
    own = {
        "action_pos": F.col("pos"), "action_id": F.col("action.action_id"), "action_item": F.col("action.item"),
        "action_item_type": F.coalesce("action.item_type", "action.item_tyep"),
        "display_pos": F.col("pos"), "display_type": F.coalesce("display.display_type", "display.query"),
        "display_item": F.col("display.item"), "display_item_type": F.col("display.item_type"),
        "display_order": of("display", "order"), "display_pos_id": of("display", "pos_id"),
        "entry": F.col("start.entry"), "loading_time_ms": of("start", "loading_time"),
        **{c: of("start", c) for c in ("open_ad_id", "open_ad_ms", "open_ad_skip_ms")},
        "ts": F.when(output == "action", of("action", "ts")).otherwise(F.coalesce(of("start", "ts"), F.col("ts"))),
    }
    return laid_out.select("output", *RECORD_KEY, *[
        F.when(output.isin([o for o in OUTPUTS if c in OUTPUT_COLUMNS[o]]), own.get(c, F.col(c))).cast(kind).alias(c)
        for c, kind in OUTPUT_TYPES.items() if c not in RECORD_KEY])


def output_rows(rows: DataFrame, output: str) -> DataFrame:
    """One output of ``all_rows``, with its own columns."""
    return rows.where(F.col("output") == output).select(*OUTPUT_COLUMNS[output])


def event_ts(decoded: DataFrame) -> DataFrame:
    """Records with a numeric envelope ``ts``: key, arrival time and ``ts``."""
    ts = _ts()
    return rows_where(decoded, ts.isNotNull(), [*_keys(), F.col("arrived_at"), ts.alias("ts")])
