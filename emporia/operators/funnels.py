"""Behaviour joined to sales: device retention, channel funnels and item conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.timefmt import utc_date_from_ms
from emporia.operators import logs

AMOUNT = "decimal(26,2)"


def retention(active: DataFrame) -> DataFrame:
    """Devices active again ``day_no`` days after their first day, per first day.

    ``active`` has one row per (dt, mid).  A device's dates are gathered in one row, which
    their number of days bounds.
    """
    per_device = active.where(F.col("dt").isNotNull()).groupBy("mid").agg(
        F.min("dt").alias("first_dt"), F.collect_set("dt").alias("dates"))
    counts = per_device.select("first_dt", F.explode("dates").alias("dt")).groupBy(
        "first_dt", F.date_diff("dt", "first_dt").cast("int").alias("day_no")
    ).agg(F.count("*").alias("devices"))
    first_day = F.max(F.when(F.col("day_no") == 0, F.col("devices"))).over(Window.partitionBy("first_dt"))
    return counts.withColumn("cohort", first_day).select(
        "first_dt", "day_no", "cohort", "devices", (F.col("devices") / F.col("cohort")).alias("rate"))


def by_channel(sessions: DataFrame, wide: DataFrame) -> DataFrame:
    """Sessions, buyers, orders and spend per day and channel.

    An order belongs to every channel through which its user came on the order's day.
    """
    sessions = sessions.where(F.col("channel").isNotNull())
    counts = sessions.groupBy("dt", "channel").agg(F.count("*").alias("sessions"))
    visitors = sessions.select("dt", "channel", F.expr("try_cast(user_id as bigint)").alias("user_id")).where(
        F.col("user_id").isNotNull()).distinct()
    orders = wide.groupBy(F.col("create_date").alias("dt"), "user_id", "order_id").agg(
        F.sum("split_total_amount").alias("amount"))
    sales = visitors.join(orders, ["dt", "user_id"]).groupBy("dt", "channel").agg(
        F.count_distinct("user_id").alias("buyers"), F.count_distinct("order_id").alias("orders"),
        F.sum("amount").alias("amount"))
    return counts.join(sales, ["dt", "channel"], "left").select(
        "dt", "channel", "sessions", F.coalesce("buyers", F.lit(0)).alias("buyers"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("amount", F.lit(0)).cast(AMOUNT).alias("amount"))


def item_conversion(decoded: DataFrame, wide: DataFrame) -> DataFrame:
    """Displays, detail views, cart additions, orders and spend per day and item."""
    def steps(rows, key, wanted, item, name):
        # Copies are dropped last, so that only the wanted rows are shuffled.
        return rows.where(wanted).dropDuplicates(key).select(
            utc_date_from_ms(F.col("ts")).alias("dt"), F.expr(f"try_cast(trim({item}) as bigint)").alias("sku_id"),
            F.lit(name).alias("step"))

    displays = steps(logs.display_rows(decoded, dedupe=False), [*logs.RECORD_KEY, "display_pos"],
                     F.col("display_item_type") == "sku_id", "display_item", "display")
    views = steps(logs.page_rows(decoded, dedupe=False), logs.RECORD_KEY,
                  (F.col("page_id") == "good_detail") & (F.col("page_item_type") == "sku_id"), "page_item", "view")
    carts = steps(logs.action_rows(decoded, dedupe=False), [*logs.RECORD_KEY, "action_pos"],
                  (F.col("action_id") == "cart_add") & (F.col("action_item_type") == "sku_id"), "action_item", "cart")
    known = F.col("dt").isNotNull() & F.col("sku_id").isNotNull()
    seen = displays.unionByName(views).unionByName(carts).where(known).groupBy("dt", "sku_id").agg(
        *[F.count_if(F.col("step") == s).alias(c)
          for s, c in [("display", "displays"), ("view", "views"), ("cart", "cart_adds")]])
    sold = wide.withColumnRenamed("create_date", "dt").where(known).groupBy("dt", "sku_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("split_total_amount").alias("amount"))
    return seen.join(sold, ["dt", "sku_id"], "full_outer").select(
        "dt", "sku_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["displays", "views", "cart_adds", "orders"]],
        F.coalesce("amount", F.lit(0)).cast(AMOUNT).alias("amount"))
