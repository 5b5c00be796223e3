"""Incremental loads of the stored daily-active and wide-order tables.

A load writes only rows that its records add or change, as a version of their own below
their dates; dates without such rows are not written.  The latest load of a key wins, and a
row that no longer holds (a header sent again with a distant time, say) is marked removed.
Earlier versions stay, so the size of a day before a load can be read from the table, and a
load that runs again finds nothing left to change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import cdc, dau, logs, orders
from emporia.operators.enrich import users_from_snapshot
from emporia.session import checkpoint_root, work_dir
from emporia.sources import sinks, tables

DEFAULT_CUT = "2025-03-17 00:00:00+00:00"
REMOVED = "removed"
RECORD = ["log_partition", "log_offset"]


def loaded_table(path: str, keys: list[str], date_col: str) -> sinks.KeyedTable:
    """A table by date in which the version of the latest load wins."""
    return sinks.KeyedTable(path, keys, date_col, [F.col(sinks.BATCH_COL).desc()])


def rows_held(table: sinks.KeyedTable, spark: SparkSession) -> DataFrame:
    """The current rows of the table, without removed ones."""
    return table.current(spark).where(~F.col(REMOVED)).drop(REMOVED)


def current_users(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Users after the given records of the change log."""
    return users_from_snapshot(cdc.dim_snapshot(cdc.row_changes(cdc.decode(changes), ["user_info"]), routes))


def first_entries(log: DataFrame) -> DataFrame:
    """Each device's first entry per day among the given records of the behaviour log."""
    return dau.first_entries(logs.session_entries(logs.page_rows(logs.decode(log), dedupe=False)))


def _entry_order(prefix: str = ""):
    of = {c: F.col(prefix + c) for c in ("ts", "page_id", *RECORD)}
    return F.struct(of["ts"].alias("ts"), of["page_id"].isNull().alias("unnamed"),
                    *[of[c].alias(c) for c in ("page_id", *RECORD)])


def earlier_entries(first: DataFrame, held: DataFrame) -> DataFrame:
    """Entries of devices new to their day, or earlier than the entry held for them."""
    known = held.select("dt", "mid", *[F.col(c).alias(f"held_{c}") for c in ("ts", "page_id", *RECORD)])
    found = first.join(known, ["dt", "mid"], "left")
    return found.where(F.col("held_ts").isNull() | (_entry_order() < _entry_order("held_"))).select(first.columns)


def changed_lines(new: DataFrame, every: DataFrame, held: DataFrame, provinces: DataFrame,
                  users: DataFrame) -> DataFrame:
    """Wide rows that the ``new`` change records add, change or remove.

    Partners can be of any age, so the orders that a new header or line names are joined
    again from ``every`` record; other orders are cut off before that join.
    """
    order_tables = ["order_info", "order_detail"]
    new, every = (cdc.row_changes(cdc.decode(raw), order_tables) for raw in (new, every))
    new_lines = orders.lines(new).select("order_id", F.col("id").alias("detail_id"))
    named = new_lines.select("order_id").union(orders.headers(new).select("id")).distinct()
    headers = orders.headers(every).join(named.withColumnRenamed("order_id", "id"), "id", "left_semi")
    lines = orders.lines(every).join(named, "order_id", "left_semi")
    fresh = orders.wide(lines, orders.enrich_headers(headers, provinces, users))

    reached = held.join(named, "order_id", "left_semi").select("detail_id").union(new_lines.select("detail_id"))
    before = held.join(reached, "detail_id", "left_semi")
    gone = before.join(fresh.select("detail_id"), "detail_id", "left_anti")
    changed = fresh.join(before.select("detail_id", *orders.VERSION_COLUMNS),
                         ["detail_id", *orders.VERSION_COLUMNS], "left_anti")
    return changed.withColumn(REMOVED, F.lit(False)).unionByName(gone.withColumn(REMOVED, F.lit(True)))


def day_sizes(table: sinks.KeyedTable, spark: SparkSession, name: str) -> DataFrame:
    """Rows per date after the first load and now, read from the stored versions."""
    day = F.col(table.partition_col).alias("dt")
    before = table.stored(spark).where(F.col(sinks.BATCH_COL) == 0).select(day, F.lit(1).alias("b"), F.lit(0).alias("a"))
    after = rows_held(table, spark).select(day, F.lit(0).alias("b"), F.lit(1).alias("a"))
    return before.unionAll(after).groupBy("dt").agg(
        F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after")
    ).select(F.lit(name).alias("table_name"), "dt", "rows_before", "rows_after")


def _early(cut: str) -> Column:
    """Whether a record arrived before ``cut``; one without a time of arrival did not."""
    return F.coalesce(F.col("arrived_at") < F.lit(cut).cast("timestamp"), F.lit(False))


def load_new(spark: SparkSession, data_dir: str, active: sinks.KeyedTable, wide: sinks.KeyedTable,
             cut: str, load: int) -> None:
    """Bring both tables up to date with the records that arrived from ``cut`` on."""
    log, changes = tables.app_log(spark, data_dir), tables.db_changes(spark, data_dir)
    late = ~_early(cut)
    provinces, users = tables.base_province(spark, data_dir), current_users(changes, tables.cdc_routes(spark, data_dir))
    entries = dau.enrich(earlier_entries(first_entries(log.where(late)), rows_held(active, spark)), provinces, users)
    lines = changed_lines(changes.where(late), changes, rows_held(wide, spark), provinces, users)
    # Both are derived from the tables they are written to; a checkpoint cuts that tie first.
    checkpoint_root(spark)
    sinks.write_all({
        "dau": lambda: active.write_batch(
            entries.select(*dau.DAU_COLUMNS, *RECORD, F.lit(False).alias(REMOVED)).checkpoint(), load),
        "order_wide": lambda: wide.write_batch(lines.checkpoint(), load),
    })


def tables_incremental(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Load the records that arrived before ``cut``, then all others; each day's size after both loads."""
    root = work_dir(spark, "tables_incremental")
    active = loaded_table(f"{root}/dau", ["dt", "mid"], "dt")
    wide = loaded_table(f"{root}/order_wide", ["detail_id"], "create_date")

    early = _early(cut)
    log, raw = (t(spark, data_dir).where(early) for t in (tables.app_log, tables.db_changes))
    provinces, users = tables.base_province(spark, data_dir), current_users(raw, tables.cdc_routes(spark, data_dir))
    changes = cdc.row_changes(cdc.decode(raw), ["order_info", "order_detail"])
    entries = dau.enrich(first_entries(log), provinces, users).select(*dau.DAU_COLUMNS, *RECORD)
    lines = orders.wide(orders.lines(changes), orders.enrich_headers(orders.headers(changes), provinces, users))
    sinks.write_all({
        "dau": lambda: active.write_batch(entries.withColumn(REMOVED, F.lit(False))),
        "order_wide": lambda: wide.write_batch(lines.withColumn(REMOVED, F.lit(False))),
    })
    load_new(spark, data_dir, active, wide, cut, 1)
    return day_sizes(active, spark, "dau").unionByName(day_sizes(wide, spark, "order_wide"))
