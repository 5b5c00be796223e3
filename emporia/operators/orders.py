"""Order facts: typed headers and lines, enrichment and the wide order-line table.

Headers (``order_info``) and lines (``order_detail``) are the insert images of
the change stream, one per id.  The wide table joins each line to the header
named by its ``order_id`` when their ``create_time`` values lie within a time
bound (24 hours), in either order of arrival.  Headers are enriched before the
one-to-many join, so each header's lookups run once, not once per line.

Money is ``decimal(16,2)`` so sums are exact and independent of row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.jsonpath import get
from emporia.functions.timefmt import completed_years, parse_utc_datetime, utc_date_of, utc_hour_of
from emporia.operators import cdc
from emporia.operators.enrich import with_province, with_user

MONEY = "decimal(16,2)"
JOIN_BOUND_SECONDS = 24 * 3600

HEADER_COLUMNS = [
    "id", "province_id", "order_status", "user_id",
    "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "feight_fee_reduce",
    "expire_time", "refundable_time", "create_time", "operate_time",
]
HEADER_ADDITIONS = [
    "create_date", "create_hour", "province_name", "province_area_code",
    "province_3166_2_code", "province_iso_code", "user_age", "user_gender",
]
# Order status that marks each milestone.
MILESTONES = {"paid_at": "1002", "cancelled_at": "1003", "finished_at": "1004", "refunding_at": "1005"}
LINE_COLUMNS = [
    "id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time",
    "split_total_amount", "split_activity_amount", "split_coupon_amount",
]
# Log offsets of the images a wide row was made of: the later line, then the later header, is current.
VERSION_COLUMNS = ["line_offset", "header_offset"]
WIDE_TYPES = {
    "detail_id": "bigint", "order_id": "bigint", "sku_id": "bigint", "order_price": MONEY, "sku_num": "bigint",
    "sku_name": "string", "split_total_amount": MONEY, "split_activity_amount": MONEY, "split_coupon_amount": MONEY,
    "province_id": "bigint", "order_status": "string", "user_id": "bigint", "total_amount": MONEY,
    "activity_reduce_amount": MONEY, "coupon_reduce_amount": MONEY, "original_total_amount": MONEY,
    "feight_fee": MONEY, "feight_fee_reduce": MONEY, "expire_time": "timestamp", "refundable_time": "timestamp",
    "create_time": "timestamp", "operate_time": "timestamp", "create_date": "date", "create_hour": "string",
    "province_name": "string", "province_area_code": "string", "province_3166_2_code": "string",
    "province_iso_code": "string", "user_age": "int", "user_gender": "string",
}
WIDE_COLUMNS = list(WIDE_TYPES)


def _money(name: str):
    return get(F.col("data"), f"$.{name}", MONEY).alias(name)


def _time(name: str):
    return parse_utc_datetime(get(F.col("data"), f"$.{name}")).alias(name)


def header_columns(images: DataFrame) -> DataFrame:
    """The 14 typed header columns of ``order_info`` row images, and their log offset."""
    d = F.col("data")
    return images.select(
        F.col("id"),
        get(d, "$.province_id", "bigint").alias("province_id"),
        get(d, "$.order_status").alias("order_status"),
        get(d, "$.user_id", "bigint").alias("user_id"),
        *[_money(c) for c in HEADER_COLUMNS[4:10]],
        *[_time(c) for c in HEADER_COLUMNS[10:]],
        "log_offset",
    )


def line_columns(images: DataFrame) -> DataFrame:
    """The 10 typed line columns of ``order_detail`` row images, and their log offset."""
    d = F.col("data")
    return images.select(
        F.col("id"),
        get(d, "$.order_id", "bigint").alias("order_id"),
        get(d, "$.sku_id", "bigint").alias("sku_id"),
        _money("order_price"),
        get(d, "$.sku_num", "bigint").alias("sku_num"),
        get(d, "$.sku_name").alias("sku_name"),
        _time("create_time"),
        _money("split_total_amount"),
        _money("split_activity_amount"),
        _money("split_coupon_amount"),
        "log_offset",
    )


def headers(changes: DataFrame) -> DataFrame:
    """Typed order headers: insert images of ``order_info``, one per id."""
    return header_columns(cdc.table_inserts(changes, "order_info"))


def lines(changes: DataFrame) -> DataFrame:
    """Typed order lines: insert images of ``order_detail``, one per id."""
    return line_columns(cdc.table_inserts(changes, "order_detail"))


def enrich_headers(hdr: DataFrame, provinces: DataFrame, users: DataFrame) -> DataFrame:
    """Headers plus creation date and hour, province columns and user attributes.

    ``users`` has id, gender and birthday; age is completed years at the
    header's creation date.  Failed lookups leave nulls and keep the header.
    Further columns of ``hdr`` pass through.
    """
    further = [c for c in hdr.columns if c not in HEADER_COLUMNS]
    out = hdr.withColumn("create_date", utc_date_of(F.col("create_time"))).withColumn(
        "create_hour", utc_hour_of(F.col("create_time"))
    )
    out = with_province(out, provinces, "province_id", {
        "name": "province_name",
        "area_code": "province_area_code",
        "iso_3166_2": "province_3166_2_code",
        "iso_code": "province_iso_code",
    })
    out = with_user(out, users, "user_id")
    out = out.withColumn("user_age", completed_years(F.col("_birthday"), F.col("create_date")))
    out = out.withColumnRenamed("_gender", "user_gender").drop("_birthday")
    return out.select(*HEADER_COLUMNS, *HEADER_ADDITIONS, *further)


def wide(lns: DataFrame, enriched: DataFrame, bound_seconds: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """Join lines to enriched headers on order id within the time bound.

    Unmatched headers and lines give no rows.  ``create_time`` is the line's;
    ``create_date`` and ``create_hour`` are the header's.
    """
    h = enriched.select(*[F.col(c).alias(f"h_{c}") for c in enriched.columns])
    cond = (F.col("order_id") == F.col("h_id")) & (
        F.abs(F.unix_seconds(F.col("create_time")) - F.unix_seconds(F.col("h_create_time")))
        <= F.lit(bound_seconds)
    )
    return wide_columns(lns.join(h, cond, "inner"))


def wide_columns(joined: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The wide row of each pair of a line and its enriched header (prefixed ``h_``), and the columns ``also``."""
    cols = [F.col("log_offset").alias("line_offset"), F.col("h_log_offset").alias("header_offset")]
    for c in WIDE_COLUMNS:
        if c == "detail_id":
            cols.append(F.col("id").alias("detail_id"))
        elif c in LINE_COLUMNS:
            cols.append(F.col(c))
        else:
            cols.append(F.col(f"h_{c}").alias(c))
    return joined.select(*cols, *also)


def match_status(hdr: DataFrame, lns: DataFrame) -> DataFrame:
    """Full outer match of headers and lines by order id, with a status per row."""
    h = hdr.select(F.col("id").alias("h_id"))
    ln = lns.select(F.col("id").alias("detail_id"), "order_id")
    joined = h.join(ln, F.col("h_id") == F.col("order_id"), "full_outer")
    status = (
        F.when(F.col("h_id").isNotNull() & F.col("detail_id").isNotNull(), "matched")
        .when(F.col("h_id").isNotNull(), "header_only")
        .otherwise("line_only")
    )
    return joined.select(
        F.coalesce(F.col("h_id"), F.col("order_id")).alias("order_id"),
        "detail_id",
        status.alias("status"),
    )


def status_current(changes: DataFrame) -> DataFrame:
    """Current status of every order from its full change history."""
    orders = _order_changes(changes).dropDuplicates(cdc.RECORD_KEY)
    latest = orders.groupBy("id").agg(
        F.count("*").alias("changes"),
        F.max(F.struct("log_offset", "order_status", "operate_time", "deleted")).alias("last"),
    )
    return latest.where(F.col("id").isNotNull()).select(
        F.col("id").alias("order_id"), "last.order_status", "last.operate_time", "last.deleted", "changes"
    )


def _order_changes(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("table_name") == "order_info").select(
        *cdc.RECORD_KEY, "id", (F.col("op") == "D").alias("deleted"),
        get(F.col("data"), "$.user_id", "bigint").alias("user_id"),
        get(F.col("data"), "$.order_status").alias("order_status"),
        _money("total_amount"), _time("create_time"), _time("operate_time"),
    )


def milestones(changes: DataFrame) -> DataFrame:
    """When each order was created, paid, cancelled, finished and sent for refund.

    A milestone is the operate time of the first change, deletes aside, that shows its
    status.  Copies of a change cannot alter a first or last one, so none are dropped.
    """
    def first_with(status):
        reached = ~F.col("deleted") & (F.col("order_status") == status)
        return F.min(F.when(reached, F.struct("log_offset", "operate_time")))

    per_order = _order_changes(changes).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct("log_offset", "user_id", "total_amount", "create_time")).alias("last"),
        *[first_with(status).alias(name) for name, status in MILESTONES.items()],
    )
    return per_order.select(
        F.col("id").alias("order_id"), "last.user_id", "last.total_amount",
        F.col("last.create_time").alias("created_at"),
        *[F.col(f"{name}.operate_time").alias(name) for name in MILESTONES],
    )
