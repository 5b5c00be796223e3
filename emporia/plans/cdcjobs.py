"""Runnable change-capture queries: routing, dimension snapshots and order facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.timefmt import completed_years
from emporia.operators import cdc, orders, temporal
from emporia.plans import inputs
from emporia.session import work_dir
from emporia.sources import sinks, tables


STORE_TYPES = {"table_name": "string", "id": "bigint", "op": "string", "data": "string", "log_partition": "int",
               "log_offset": "bigint"}


def dim_store(path: str) -> sinks.KeyedTable:
    """The keyed dimension store: one current image per (table, id), greatest offset wins."""
    return sinks.KeyedTable(
        path, ["table_name", "id"], "table_name",
        [F.col("log_offset").desc(), F.col(sinks.WRITTEN_COL).desc()], STORE_TYPES,
    )


def store_rows(changes: DataFrame) -> DataFrame:
    """Dimension changes as stored: the image as JSON text, ordering columns kept."""
    return changes.select(
        "table_name", "id", "op", cdc.image_text(changes).alias("data"), "log_partition", "log_offset"
    )


def current_dimensions(store: sinks.KeyedTable, spark: SparkSession,
                       keep_deleted: bool = False) -> DataFrame:
    cur = store.current(spark)
    if not keep_deleted:
        cur = cur.where(F.col("op") != "D")
    return cur.select("table_name", "id", "op", "data")


def store_users(store: sinks.KeyedTable, spark: SparkSession) -> DataFrame:
    """Typed user rows (id, gender, birthday, create_time) from the dimension store.

    The store is partitioned by table, so only the user partition is read.
    """
    from emporia.operators.enrich import users_from_snapshot

    cur = current_dimensions(store, spark).where(F.col("table_name") == "user_info")
    return users_from_snapshot(cur.withColumn("data", F.try_parse_json(F.col("data"))))


def build_dim_store(spark: SparkSession, raw: DataFrame, routes: DataFrame, path: str,
                    batch_id: int = 0) -> sinks.KeyedTable:
    """Upsert the dimension-routed changes of ``raw`` into the keyed store at ``path``."""
    changes = cdc.row_changes(cdc.decode(raw))
    dims = cdc.routed(changes, routes, "dim").dropDuplicates(["log_partition", "log_offset"])
    store = dim_store(path)
    store.write_batch(store_rows(dims), batch_id)
    return store


def route_changes(spark: SparkSession, raw: DataFrame, routes: DataFrame, out_dir: str,
                  batch_id: int = 0) -> DataFrame:
    """Route one input of change records.

    Writes fact rows under their topics, upserts dimension changes into the
    keyed store and quarantines malformed records.  Routing is re-read from
    ``routes`` on every call.  Returns the fact rows of this input.

    Every record is decoded once, into a stored table from which all outputs are cut.
    """
    decoded = cdc.all_rows(cdc.decode(raw))
    sinks.overwrite(decoded, f"{out_dir}/changes")
    changes = spark.read.schema(decoded.schema).parquet(f"{out_dir}/changes")
    facts = cdc.fact_rows(changes, routes)
    dims = cdc.routed(changes, routes, "dim").dropDuplicates(["log_partition", "log_offset"])
    store = dim_store(f"{out_dir}/dims")
    sinks.write_all({
        "facts": lambda: sinks.write_topic_folder(facts, f"{out_dir}/facts", "topic"),
        "dims": lambda: store.write_batch(store_rows(dims), batch_id),
        "rejects": lambda: sinks.overwrite(cdc.rejected(changes), f"{out_dir}/rejects"),
    })
    return spark.read.schema(facts.schema).parquet(f"{out_dir}/facts").select(
        "topic", "log_partition", "log_offset", "id", "data")


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route changes to fact topics and the dimension store; return the fact rows."""
    return route_changes(
        spark, tables.read_table(spark, data_dir, "db_changes"), tables.cdc_routes(spark, data_dir),
        work_dir(spark, "cdc_route"),
    )


def dim_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dimension rows, deletes applied."""
    return cdc.snapshot_rows(inputs.snapshot(spark, data_dir))


def dim_snapshot_keep_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dimension rows where a delete is stored like an upsert."""
    return cdc.snapshot_rows(inputs.snapshot(spark, data_dir, keep_deleted=True))


def user_age_as_of(spark: SparkSession, data_dir: str, as_of=dt.date(2025, 3, 31)) -> DataFrame:
    """Every current user's age in completed years on ``as_of``."""
    return inputs.users(spark, data_dir).select(
        F.col("id").alias("user_id"), "birthday", "gender",
        completed_years(F.col("birthday"), F.lit(as_of).cast("date")).alias("age"),
    )


def order_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines, one per line id."""
    return orders.lines(inputs.changes(spark, data_dir, ["order_detail"])).select(*orders.LINE_COLUMNS)


def order_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order headers with creation date, hour, province and user attributes."""
    return inputs.enriched_headers(spark, data_dir).drop("log_offset")


def order_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers and lines matched by order id: matched, header-only or line-only."""
    ch = inputs.changes(spark, data_dir, ["order_info", "order_detail"])
    return orders.match_status(orders.headers(ch), orders.lines(ch))


def order_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every order from its full change history."""
    return orders.status_current(inputs.changes(spark, data_dir, ["order_info"]))


def wide_table(path: str) -> sinks.KeyedTable:
    """The wide order-line table: partitioned by create_date, keyed by detail_id.

    The row of the latest line and header images wins.  A header sent again with another
    date stays within a day of its line, so a row moves by two days at most.
    """
    return sinks.KeyedTable(path, ["detail_id"], "create_date", [
        *[F.col(c).desc_nulls_last() for c in orders.VERSION_COLUMNS], F.col(sinks.WRITTEN_COL).desc(),
    ], orders.WIDE_TYPES | {c: "bigint" for c in orders.VERSION_COLUMNS}, moves_days=2)


def order_wide_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide order-line table, store it keyed by detail_id and read it back."""
    table = wide_table(work_dir(spark, "order_wide"))
    table.write_batch(inputs.order_wide(spark, data_dir), 0)
    return table.current(spark).select(*orders.WIDE_COLUMNS)


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each order was created, paid, cancelled, finished and sent for refund."""
    return orders.milestones(inputs.changes(spark, data_dir, ["order_info"]))


def dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity range of every image of every dimension row."""
    return cdc.dim_history(inputs.changes(spark, data_dir), tables.cdc_routes(spark, data_dir))


def order_wide_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the product and buyer attributes valid when they were ordered."""
    return temporal.order_attributes(inputs.order_wide(spark, data_dir), dim_history(spark, data_dir))
