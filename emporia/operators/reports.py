"""Dashboard reports over page rows, sessions and the wide order table.

Each report covers a trailing window ``[as_of - days, as_of - 1]`` of UTC
dates (see ``emporia.functions.timefmt.report_window``).  Every measure is a
grouped aggregate; distinct counts are planned by Spark as a two-level
aggregation, so no group is gathered whole.  Date series are zero-filled from
a generated frame of the window's dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.timefmt import utc_date_from_ms

AMOUNT = "decimal(26,2)"
FUNNEL_STAGES = [(1, "home"), (2, "good_detail"), (3, "cart"), (4, "trade"), (5, "payment")]


def _dates(spark, start, days: int) -> DataFrame:
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("dt"))


def pages_in_window(pages: DataFrame, start, end) -> DataFrame:
    """Page rows whose UTC date of ts lies in [start, end], with ``dt``."""
    return pages.withColumn("dt", utc_date_from_ms(F.col("ts"))).where(
        F.col("dt").between(F.lit(start), F.lit(end))
    )


def pv_daily(pages: DataFrame, start, days: int) -> DataFrame:
    dates = _dates(pages.sparkSession, start, days)
    counts = pages.groupBy("dt").agg(F.count("*").alias("pv"))
    return dates.join(counts, "dt", "left").select(
        "dt", F.coalesce("pv", F.lit(0)).cast("bigint").alias("pv")
    )


def uv_daily(pages: DataFrame, start, days: int) -> DataFrame:
    dates = _dates(pages.sparkSession, start, days)
    counts = pages.groupBy("dt").agg(F.count_distinct("mid").alias("uv"))
    return dates.join(counts, "dt", "left").select(
        "dt", F.coalesce("uv", F.lit(0)).cast("bigint").alias("uv")
    )


def _device() -> Column:
    """The device as sketches take it: they leave out empty texts, so it gets a first character."""
    return F.concat(F.lit("m"), F.col("mid"))


def uv_daily_approx(pages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct devices per day with a mergeable HLL sketch.

    With ``lg_k = 14`` the relative standard error is below 1%; small counts
    are kept exactly by the sketch's list mode.  Sketches are order- and
    duplicate-insensitive, so daily sketches can be stored and unioned for
    longer windows.
    """
    dated = pages.where(F.col("mid").isNotNull()).withColumn("dt", utc_date_from_ms(F.col("ts")))
    return dated.where(F.col("dt").isNotNull()).groupBy("dt").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_device(), lg_k)).cast("double").alias("uv_estimate")
    )


def device_sketches(pages: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable sketch of the distinct devices per day."""
    dated = pages.where(F.col("mid").isNotNull()).withColumn("dt", utc_date_from_ms(F.col("ts")))
    return dated.where(F.col("dt").isNotNull()).groupBy("dt").agg(
        F.hll_sketch_agg(_device(), lg_k).alias("devices"))


def uv_windows(sketches: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct devices of the ``days`` up to every stored date, from sketches alone."""
    days = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days")
    reach = sketches.select("dt", "devices", days).withColumn(
        "end_dt", F.explode(F.sequence("dt", F.date_add("dt", F.col("days") - 1))))
    ends = sketches.select(F.col("dt").alias("end_dt"))
    return reach.join(ends, "end_dt", "left_semi").groupBy("end_dt", "days").agg(
        F.round(F.hll_sketch_estimate(F.hll_union_agg("devices"))).cast("double").alias("uv_estimate"))


def hourly_trade(wide: DataFrame, td) -> DataFrame:
    """Orders, buyers and spend per hour of ``td``, and orders and spend of the day before."""
    today = F.col("create_date") == F.lit(td).cast("date")
    before = F.col("create_date") == F.date_sub(F.lit(td).cast("date"), 1)
    sums = wide.where(today | before).groupBy(F.col("create_hour").alias("hr")).agg(
        F.count_distinct(F.when(today, F.col("order_id"))).alias("orders"),
        F.count_distinct(F.when(today, F.col("user_id"))).alias("buyers"),
        F.sum(F.when(today, F.col("split_total_amount"))).alias("amount"),
        F.count_distinct(F.when(before, F.col("order_id"))).alias("orders_before"),
        F.sum(F.when(before, F.col("split_total_amount"))).alias("amount_before"),
    )
    hours = wide.sparkSession.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hr"))
    kinds = {"orders": "bigint", "buyers": "bigint", "amount": AMOUNT,
             "orders_before": "bigint", "amount_before": AMOUNT}
    return hours.join(sums, "hr", "left").select(
        "hr", *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in kinds.items()]).orderBy("hr")


def visit_total(pages: DataFrame) -> DataFrame:
    return pages.agg(
        F.count("*").cast("bigint").alias("pv_count"),
        F.count_distinct("mid").cast("bigint").alias("uv_count"),
        F.count_distinct(F.when(F.col("is_new") == "1", F.col("mid"))).cast("bigint").alias("new_count"),
    )


def channel_pv(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count("*").cast("bigint").alias("pv")
    )


def funnel(pages: DataFrame) -> DataFrame:
    spark = pages.sparkSession
    stages = spark.createDataFrame(FUNNEL_STAGES, "stage_no int, stage string")
    users = pages.where(
        F.col("user_id").isNotNull() & (F.col("user_id") != "")
        & F.col("page_id").isin([s for _, s in FUNNEL_STAGES])
    ).groupBy(F.col("page_id").alias("stage")).agg(F.count_distinct("user_id").alias("users"))
    return stages.join(users, "stage", "left").select(
        "stage_no", "stage", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    ).orderBy("stage_no")


def sessions_in_window(sessions: DataFrame, start, end) -> DataFrame:
    return sessions.where(F.col("dt").between(F.lit(start), F.lit(end)))


def channel_bounce(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count("*").cast("bigint").alias("sessions"),
        F.count_if("bounce").cast("bigint").alias("bounces"),
    ).withColumn("bounce_rate", (F.col("bounces") / F.col("sessions")).cast("double"))


def new_vs_returning(sessions: DataFrame) -> DataFrame:
    kind = F.when(F.col("is_new") == "1", "new").otherwise("old")
    return sessions.groupBy(kind.alias("visitor_type")).agg(
        F.count("*").cast("bigint").alias("sessions"),
        F.sum("pages").cast("bigint").alias("pv"),
        F.count_distinct("mid").cast("bigint").alias("uv"),
        (F.count_if("bounce") / F.count("*")).cast("double").alias("bounce_rate"),
        F.avg("duration_ms").cast("double").alias("avg_duration_ms"),
        (F.sum("pages") / F.count("*")).cast("double").alias("avg_pages"),
    )


def orders_in_window(wide: DataFrame, start, end) -> DataFrame:
    return wide.where(F.col("create_date").between(F.lit(start), F.lit(end)))


def order_total(wide_window: DataFrame) -> DataFrame:
    return wide_window.agg(
        F.count_distinct("order_id").cast("bigint").alias("order_count"),
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"),
        F.count_distinct("user_id").cast("bigint").alias("order_user"),
    )


def orders_by_area(wide_window: DataFrame) -> DataFrame:
    return wide_window.where(F.col("province_name").isNotNull()).groupBy("province_name").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders")
    )


def with_sku(wide_window: DataFrame, skus: DataFrame, field: str) -> DataFrame:
    """Lines with the sku dimension's ``field`` as ``name``; lines without one dropped."""
    s = skus.select(F.col("id").alias("sku_id"), F.col(field).alias("name")).where(
        F.col("name").isNotNull()
    )
    return wide_window.join(s, "sku_id", "inner")


def category_share(lines_named: DataFrame, num: int = 7) -> DataFrame:
    """Top ``num`` categories by distinct orders, the rest summed into 'other'."""
    per = lines_named.groupBy("name").agg(F.count_distinct("order_id").alias("orders"))
    order = [F.col("orders").desc(), F.col("name").asc()]
    top = per.orderBy(*order).limit(num)
    # At most ``num`` rows remain, so numbering them in one window is bounded.
    top = top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "name", F.col("orders").cast("bigint"),
    )
    totals = per.agg(F.count("*").alias("n"), F.sum("orders").alias("all_orders"))
    shown = top.agg(F.sum("orders").alias("shown"))
    # Two one-row results side by side: stack them and keep each column's value.
    both = totals.unionByName(shown, allowMissingColumns=True).agg(
        F.max("n").alias("n"), F.max("all_orders").alias("all_orders"), F.max("shown").alias("shown")
    )
    rest = both.where(F.col("n") > num).select(
        F.lit(num + 1).cast("int").alias("rank"), F.lit("other").alias("name"),
        (F.col("all_orders") - F.coalesce(F.col("shown"), F.lit(0))).cast("bigint").alias("orders"),
    )
    return top.unionByName(rest).orderBy("rank")


def top_by_amount(lines_named: DataFrame, num: int = 7) -> DataFrame:
    """Top ``num`` names by summed spend, ties by name."""
    per = lines_named.groupBy("name").agg(F.sum("split_total_amount").cast(AMOUNT).alias("amount"))
    top = per.orderBy(F.col("amount").desc(), F.col("name").asc()).limit(num)
    # At most ``num`` rows remain, so numbering them in one window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(F.col("amount").desc(), F.col("name").asc()))
        .cast("int").alias("rank"),
        "name", "amount",
    )


def paying_users(users: DataFrame, wide_window: DataFrame, registered_by) -> DataFrame:
    """Registered users split into buyers in the window and the rest."""
    reg = users.where(F.col("reg_date") <= F.lit(registered_by)).select(F.col("id").alias("user_id"))
    buyers = wide_window.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    marked = reg.join(buyers.withColumn("bought", F.lit(True)), "user_id", "left")
    return marked.agg(
        F.count_if(F.col("bought").isNotNull()).cast("bigint").alias("buyers"),
        F.count_if(F.col("bought").isNull()).cast("bigint").alias("non_buyers"),
    )


def user_total(users: DataFrame, wide: DataFrame, start, end) -> DataFrame:
    """Cumulative and new users and buyers, and spend per buyer in the window."""
    u = users.agg(
        F.count_if(F.col("reg_date") <= F.lit(end)).cast("bigint").alias("user_total"),
        F.count_if(F.col("reg_date").between(F.lit(start), F.lit(end))).cast("bigint")
        .alias("new_user_count"),
    )
    first_buy = wide.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("create_date").alias("first_date")
    )
    b = first_buy.agg(
        F.count_if(F.col("first_date") <= F.lit(end)).cast("bigint").alias("order_user_total"),
        F.count_if(F.col("first_date").between(F.lit(start), F.lit(end))).cast("bigint")
        .alias("new_order_user_count"),
    )
    win = wide.where(F.col("create_date").between(F.lit(start), F.lit(end))).agg(
        F.sum("split_total_amount").alias("amt"), F.count_distinct("user_id").alias("buyers")
    ).select(
        F.when(F.col("buyers") > 0, F.col("amt").cast("double") / F.col("buyers")).alias("pct")
    )
    # Three one-row results side by side: stack them and keep each column's value.
    stacked = u.unionByName(b, allowMissingColumns=True).unionByName(win, allowMissingColumns=True)
    return stacked.agg(
        *[F.max(c).alias(c) for c in ["user_total", "new_user_count", "order_user_total",
                                      "new_order_user_count", "pct"]]
    )


def daily_kpis(pages_dt: DataFrame, first: DataFrame, wide: DataFrame) -> DataFrame:
    """One row per date with page rows or order lines; absent measures are 0."""
    traffic = pages_dt.where(F.col("dt").isNotNull()).groupBy("dt").agg(
        F.count("*").alias("pv"), F.count_distinct("mid").alias("uv")
    )
    dau = first.groupBy("dt").agg(F.count("*").alias("dau"))
    sales = wide.where(F.col("create_date").isNotNull()).groupBy(F.col("create_date").alias("dt")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("split_total_amount").alias("order_amount"),
        F.count_distinct("user_id").alias("buyers"),
    )
    # Daily actives are page views too, so their dates need no row of their own.
    out = traffic.join(dau, "dt", "left").join(sales, "dt", "full_outer")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "dt", z("pv"), z("uv"), z("dau"), z("orders"),
        F.coalesce(F.col("order_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"),
        z("buyers"),
    )
