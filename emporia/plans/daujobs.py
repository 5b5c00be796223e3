"""Runnable daily-active queries: the DAU table, its day reports and maintenance jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import dau
from emporia.plans import inputs
from emporia.session import checkpoint_root, work_dir
from emporia.sources import sinks, tables

DEFAULT_DAY = dt.date(2025, 3, 15)


def dau_store(path: str) -> sinks.KeyedTable:
    """The daily-active table: partitioned by dt, keyed by (dt, mid), earliest entry wins."""
    return sinks.KeyedTable(
        path, ["dt", "mid"], "dt",
        [F.col("ts").asc(), F.col("page_id").asc_nulls_last(), F.col(sinks.WRITTEN_COL).desc()], dau.DAU_TYPES,
    )


def dau_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily-active table, store it partitioned by dt and read it back."""
    table = dau_store(work_dir(spark, "dau"))
    table.write_batch(inputs.dau_rows(spark, data_dir), 0)
    return table.current(spark).select(*dau.DAU_COLUMNS)


def _first(spark: SparkSession, data_dir: str) -> DataFrame:
    # Day reports need only the winning entry's day and hour, not its enrichment.
    return inputs.first_entries(spark, data_dir, payload=[])


def dau_total(spark: SparkSession, data_dir: str, td=DEFAULT_DAY) -> DataFrame:
    """Number of daily-active devices of day ``td``; zero for a day without data."""
    return dau.total_for_day(_first(spark, data_dir), td)


def dau_by_hour(spark: SparkSession, data_dir: str, td=DEFAULT_DAY) -> DataFrame:
    """Daily-active devices of day ``td`` by hour of first entry."""
    return dau.by_hour(_first(spark, data_dir), td)


def dau_realtime(spark: SparkSession, data_dir: str, td=DEFAULT_DAY) -> DataFrame:
    """Hourly new devices today and yesterday, zero-filled, with today's total."""
    return dau.realtime(_first(spark, data_dir), td)


def reenrich(spark: SparkSession, table: sinks.KeyedTable, provinces: DataFrame,
             users: DataFrame, batch_id: int) -> list:
    """Re-run enrichment for the dates whose stored rows have null dimension columns.

    Only those dates are rewritten, as a new batch of the keyed table carrying
    every current row of the date, so the (dt, mid) key stays unique and the
    chosen entry of each key is unchanged.  Returns the rewritten dates.
    """
    current = table.current(spark)
    nulls = F.lit(False)
    for c in dau.ENRICH_COLUMNS:
        nulls = nulls | F.col(c).isNull()
    affected = current.where(nulls).select("dt").distinct()
    rows = current.join(affected, "dt", "left_semi").drop(*dau.ENRICH_COLUMNS)
    fresh = dau.enrich(rows, provinces, users).select(*dau.DAU_COLUMNS)
    days = [r["dt"] for r in affected.collect()]
    if days:
        # The new batch is derived from the table it is written to; a reliable
        # checkpoint in the shared folder cuts that dependency first.
        checkpoint_root(spark)
        table.write_batch(fresh.checkpoint(), batch_id)
    return days


def dau_reenrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill dimension columns left null because dimensions lagged the facts.

    The table is first written the way a streaming job leaves it when the user
    and province dimensions are not there yet (enrichment from empty
    dimensions), then the affected dates are re-enriched from the current
    snapshot and province table.
    """
    table = dau_store(work_dir(spark, "dau_reenrich"))
    first = inputs.first_entries(spark, data_dir)
    provinces = tables.base_province(spark, data_dir)
    users = inputs.users(spark, data_dir)
    lagging = dau.enrich(first, provinces.limit(0), users.limit(0)).select(*dau.DAU_COLUMNS)
    table.write_batch(lagging, 0)
    reenrich(spark, table, provinces, users, 1)
    return table.current(spark).select(
        "dt", "mid", "user_gender", "user_age", "province_name", "province_iso_code",
        "province_3166_2", "province_area_code",
    )


def compact_keyed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the batch-by-batch DAU and wide-order tables to one row per key, in place.

    Both tables are written in two batches, the first before user and province attributes
    were known, so that every row has an outdated version.  Returns per table and date the
    rows that readers met before and after compaction, and the distinct keys.
    """
    from emporia.plans.cdcjobs import wide_table

    root, out = work_dir(spark, "compact"), []
    checkpoint_root(spark)
    for name, table, rows, key in [
        ("dau", dau_store(f"{root}/dau"), inputs.dau_rows(spark, data_dir), "mid"),
        ("order_wide", wide_table(f"{root}/order_wide"), inputs.order_wide(spark, data_dir), "detail_id"),
    ]:
        day = F.col(table.partition_col)
        # Both batches hold the same rows, which are made once.
        rows.write.parquet(f"{root}/rows_of_{name}")
        rows = spark.read.schema(rows.schema).parquet(f"{root}/rows_of_{name}")
        bare = {c: F.lit(None).cast(t) for c, t in rows.dtypes if c.startswith(("user_gender", "user_age", "province_name"))}
        table.write_batch(rows.withColumns(bare), 1)
        table.write_batch(rows, 2)
        before = table.live(spark).groupBy(day.alias("dt")).agg(F.count("*").alias("stored_before")).checkpoint()
        span = before.agg(F.min("dt"), F.max("dt")).first()
        if span[0] is not None:
            table.compact(spark, tuple(span))
        after = table.live(spark).groupBy(day.alias("dt")).agg(
            F.count("*").alias("stored_after"), F.count_distinct(key).alias("keys"))
        out.append(before.join(after, "dt", "full_outer").select(F.lit(name).alias("table_name"), "dt", *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stored_before", "stored_after", "keys")]))
    return out[0].unionByName(out[1])
