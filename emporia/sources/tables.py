"""Raw input tables of the shop, read with declared schemas.

Two tables are topic dumps: ``app_log`` (behaviour log) and ``db_changes``
(change capture).  Each row is one delivered record: its topic partition, its
offset within the partition, the broker's arrival time and the body text.
Rows equal in (log_partition, log_offset) are re-deliveries of one record.

``base_province`` is the province dimension, ``cdc_routes`` the change-routing
configuration and ``item_searches`` a table of search and statistics requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_SCHEMA = "log_partition int, log_offset bigint, arrived_at timestamp, value string"

SCHEMAS = {
    "app_log": TOPIC_SCHEMA,
    "db_changes": TOPIC_SCHEMA,
    "base_province": (
        "id bigint, name string, region_id string, area_code string, "
        "iso_code string, iso_3166_2 string"
    ),
    "cdc_routes": "route_id bigint, table_name string, kind string, added_at timestamp",
    "item_searches": (
        "search_id bigint, requested_at timestamp, search_date string, keyword string, "
        "page_no int, page_size int, stat_field string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log")


def db_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_changes")


def base_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "base_province")


def cdc_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdc_routes")


def item_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_searches")
