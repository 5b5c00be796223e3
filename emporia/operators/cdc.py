"""Change-capture routing and dimension snapshots.

A change record's body is an envelope ``{database, table, type, ts, data,
old, ...}``.  ``insert`` and ``bootstrap-insert`` become op ``I``, ``update``
``U`` and ``delete`` ``D``; bootstrap markers and ``table-alter`` carry no row
and are dropped.  The routing configuration lists tables as ``fact`` (sent to
per-table, per-operation fact topics ``DWD_<TABLE>_<op>``) or ``dim``
(maintained as a keyed dimension store); a table may be on both lists.  A
route applies to records that arrived at or after its ``added_at``.

Changes of one row sit in one topic partition in commit order, so the change
with the greatest offset is the row's current image.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from emporia.functions.jsonpath import get, get_variant, rows_where, to_json_text, with_parsed

RECORD_KEY = ["log_partition", "log_offset"]

OP_OF_TYPE = {"insert": "I", "bootstrap-insert": "I", "update": "U", "delete": "D"}


def _op(type_col: Column) -> Column:
    expr = None
    for type_, op in OP_OF_TYPE.items():
        expr = (F.when(type_col == type_, op) if expr is None else expr.when(type_col == type_, op))
    return expr


def decode(raw: DataFrame) -> DataFrame:
    """Every change record with ``rec``, its body as a variant (null when malformed)."""
    return with_parsed(raw.select(*RECORD_KEY, "arrived_at", "value"))


def rejects(decoded: DataFrame) -> DataFrame:
    """Change records whose body is not one JSON object."""
    return rows_where(decoded, F.col("rec").isNull(), [
        F.col("log_partition"), F.col("log_offset"), F.lit("malformed").alias("reason"),
        F.col("value"),
    ]).dropDuplicates(RECORD_KEY)


def row_changes(decoded: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Changes that carry a row: table, type, op, row id and the row image as a variant.

    ``tables`` keeps only changes of those tables, decided before the row
    image is copied out of the envelope.
    """
    rec = F.col("rec")
    op = _op(get(rec, "$.type"))
    cond = op.isNotNull()
    if tables is not None:
        cond = cond & get(rec, "$.table").isin(list(tables))
    return rows_where(decoded, cond, [
        F.col("log_partition"), F.col("log_offset"), F.col("arrived_at"),
        get(rec, "$.table").alias("table_name"),
        get(rec, "$.type").alias("type"),
        op.alias("op"),
        get(rec, "$.data.id", "bigint").alias("id"),
        get_variant(rec, "$.data").alias("data"),
        get(rec, "$.ts", "bigint").alias("ts"),
    ])


def all_rows(decoded: DataFrame) -> DataFrame:
    """Row changes with their image as JSON text, and malformed records, from one pass.

    ``reason`` and ``value`` are filled for malformed records only, which name no table.
    """
    rec = F.col("rec")
    op, malformed = _op(get(rec, "$.type")), rec.isNull()
    return rows_where(decoded, malformed | op.isNotNull(), [
        *[F.col(c) for c in (*RECORD_KEY, "arrived_at")], get(rec, "$.table").alias("table_name"), op.alias("op"),
        get(rec, "$.data.id", "bigint").alias("id"), to_json_text(get_variant(rec, "$.data")).alias("data"),
        F.when(malformed, "malformed").alias("reason"), F.when(malformed, F.col("value")).alias("value"),
    ])


def rejected(rows: DataFrame) -> DataFrame:
    """The malformed records among ``all_rows``."""
    return rows.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "value").dropDuplicates(RECORD_KEY)


def image_text(changes: DataFrame) -> Column:
    """The row image of changes as JSON text, which it may be already."""
    return F.col("data") if dict(changes.dtypes)["data"] == "string" else to_json_text(F.col("data"))


def routed(changes: DataFrame, routes: DataFrame, kind: str) -> DataFrame:
    """Changes routed as ``kind`` ('fact' or 'dim'); a table on both lists goes both ways.

    A route applies from its ``added_at`` on, always when that is null, and the
    earliest route of a table decides.  The configuration is read afresh with
    every call.  Spark broadcasts it while it is small.
    """
    since = routes.where(F.col("kind") == kind).groupBy(F.col("table_name").alias("_routed")).agg(
        F.min("added_at").alias("_since"), F.count_if(F.col("added_at").isNull()).alias("_always"))
    applies = (F.col("table_name") == F.col("_routed")) & (
        (F.col("_always") > 0) | (F.col("arrived_at") >= F.col("_since")))
    return changes.join(since, applies, "left_semi")


def fact_rows(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per routed fact change, with its fact topic and the row image as JSON."""
    facts = routed(changes, routes, "fact").select(
        F.concat(F.lit("DWD_"), F.upper("table_name"), F.lit("_"), F.col("op")).alias("topic"),
        *RECORD_KEY, "id", image_text(changes).alias("data"),
    )
    return facts.dropDuplicates(RECORD_KEY)


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "log_offset") -> DataFrame:
    """The row with the greatest ``order_col`` per key.

    ``row_number`` over the key lets Spark keep only the top row of each key in
    every map task before the shuffle (a partial group limit), so even a very
    hot key moves at most one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dim_snapshot(changes: DataFrame, routes: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Current image per (table, id) of dimension-routed tables.

    With ``keep_deleted`` a winning delete stays as a row with op ``D`` and the
    deleted image, which is how a store that treats deletes as upserts ends up.
    Returns table_name, id, op, data (variant), log_partition, log_offset.
    """
    dims = routed(changes, routes, "dim").select(
        "table_name", "id", "op", "data", *RECORD_KEY
    )
    snap = latest_per_key(dims, ["table_name", "id"])
    if not keep_deleted:
        snap = snap.where(F.col("op") != "D")
    return snap


def dim_history(changes: DataFrame, routes: DataFrame, block: int = 100_000) -> DataFrame:
    """One row per image of a dimension row with the time it was valid: [valid_from, valid_to).

    A change's time is its envelope ``ts``, else its arrival, and never earlier than that
    of the row's previous change.  A delete only ends a range.  ``valid_to`` is null for
    the current image.

    A row may change very often, so its changes are ordered in blocks of ``block``
    offsets; one summary per block carries the latest time and the next change across.
    """
    in_years = F.col("ts").between(-62_135_596_800, 253_402_300_799)  # years 1 to 9999
    when = F.coalesce(F.timestamp_seconds(F.when(in_years, F.col("ts"))), F.col("arrived_at"))
    v = routed(changes, routes, "dim").select(
        "table_name", "id", "op", to_json_text(F.col("data")).alias("data"), *RECORD_KEY, when.alias("at"),
        F.floor(F.col("log_offset") / F.lit(block)).alias("block"),
    ).dropDuplicates(RECORD_KEY)
    row = ["table_name", "id"]
    in_block = Window.partitionBy(*row, "block").orderBy("log_offset")
    v = v.withColumn("latest_here", F.max("at").over(in_block)).withColumn(
        "next_here", F.lead(F.struct("log_offset", "at")).over(in_block))
    by_row = Window.partitionBy(*row).orderBy("block")
    carried = v.groupBy(*row, "block").agg(
        F.max("at").alias("latest"), F.min(F.struct("log_offset", "at")).alias("first"),
    ).select(
        *[F.col(c).alias(f"_{c}") for c in [*row, "block"]],
        F.max("latest").over(by_row.rowsBetween(Window.unboundedPreceding, -1)).alias("latest_before"),
        F.lead("first").over(by_row).alias("next_block"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*row, "block"]]
    start, following = F.greatest("latest_here", "latest_before"), F.coalesce("next_here", "next_block")
    return v.join(carried, same, "left").where(F.col("op") != "D").select(
        *row, "log_offset", "data", start.alias("valid_from"),
        F.when(following.isNotNull(), F.greatest(following["at"], start)).alias("valid_to"),
    )


def snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot as returned to users: the image serialised as JSON text."""
    return snapshot.select("table_name", "id", "op", to_json_text(F.col("data")).alias("data"))


def table_inserts(changes: DataFrame, table: str) -> DataFrame:
    """Insert images of one table, one per id (greatest offset), copies dropped."""
    ins = changes.where((F.col("table_name") == table) & (F.col("op") == "I"))
    return latest_per_key(ins, ["id"])


def dimension(snapshot: DataFrame, table: str, fields: dict[str, str]) -> DataFrame:
    """Typed columns of one dimension from the snapshot: id plus ``fields`` (name -> type)."""
    data = F.col("data")
    return snapshot.where(F.col("table_name") == table).select(
        "id", *[get(data, f"$.{name}", type_).alias(name) for name, type_ in fields.items()]
    )
