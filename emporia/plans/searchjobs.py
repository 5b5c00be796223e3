"""Runnable item-search queries over the wide order table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import ranking, search
from emporia.plans import inputs
from emporia.session import work_dir
from emporia.sources import sinks, tables

DEFAULT_DAY = dt.date(2025, 3, 15)
DEFAULT_KEYWORD = "青岚 手机"


def _matches(spark, data_dir, day, keyword) -> DataFrame:
    return search.matching_lines(inputs.order_wide(spark, data_dir, day, day), day, keyword)


def item_match(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
               keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Lines of ``day`` whose item name holds every token of ``keyword``."""
    return _matches(spark, data_dir, day, keyword).select("detail_id", "order_id", "sku_name")


def item_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index of item-name tokens per day."""
    return search.token_index(inputs.order_wide(spark, data_dir))


def item_detail_page(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
                     keyword: str = DEFAULT_KEYWORD, page_no: int | None = 1,
                     page_size: int = 20) -> DataFrame:
    """One page of matching lines, newest first."""
    return search.detail_page(_matches(spark, data_dir, day, keyword), page_no, page_size)


def item_detail_total(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
                      keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Exact number of matching lines."""
    return search.detail_total(_matches(spark, data_dir, day, keyword))


def item_stats_by_field(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
                        keyword: str = DEFAULT_KEYWORD, field: str = "user_age") -> DataFrame:
    """Lines and spend per value of ``field``, the 100 largest groups."""
    return search.stats_by_field(_matches(spark, data_dir, day, keyword), field)


def item_stats_gender(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
                      keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Spend split into the two gender labels."""
    return search.stats_gender(_matches(spark, data_dir, day, keyword))


def item_stats_age(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
                   keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Spend in three age bands."""
    return search.stats_age(_matches(spark, data_dir, day, keyword))


def item_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the whole table of search requests at once."""
    return search.search_batch(tables.item_searches(spark, data_dir),
                               inputs.order_wide(spark, data_dir))


def item_stats_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by gender or age band for the whole table of search requests."""
    return search.stats_batch(tables.item_searches(spark, data_dir),
                              inputs.order_wide(spark, data_dir))


def store_index(wide: DataFrame, path: str) -> None:
    """Store the search index of order lines by day; days built again are replaced."""
    postings = ranking.postings(wide).repartition("create_date", "part")
    postings.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "create_date", "part").parquet(f"{path}/postings")
    sinks.overwrite_partitions(ranking.lines(wide).hint("rebalance", "create_date"), f"{path}/lines", "create_date")


def item_search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every search request with the lines of its page, most relevant first, from a stored index."""
    path = work_dir(spark, "search_index")
    wide = inputs.order_wide(spark, data_dir).select("create_date", "create_time", "detail_id", "sku_name")
    wide.write.parquet(f"{path}/sold")  # both parts of the index are cut from it
    store_index(spark.read.schema(wide.schema).parquet(f"{path}/sold"), path)
    return ranking.answer(tables.item_searches(spark, data_dir), *ranking.read_index(spark, path))
