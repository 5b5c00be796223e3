"""Visitors and buyers of any period, from one summary of each user set per day.

A theta sketch holds a bounded sample of a set's hashes.  Unlike other distinct-count
sketches it can be intersected and subtracted, so stored days answer who visited, who
bought, who did both and who came back, without reading page rows or orders again.  Sets of
fewer than 2**``LG_SIZE`` users are held whole; for larger ones the standard error is below
1 % of the union of the sets that an estimate combines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.timefmt import utc_date_from_ms

LG_SIZE = 14
SKETCHES = "user_set string, users binary, dt date"
VISITORS, BUYERS = "visitors", "buyers"


def daily_sketches(pages: DataFrame, wide: DataFrame, lg_size: int = LG_SIZE) -> DataFrame:
    """One sketch per date and user set.  Repeated rows do not change a set."""
    visits = pages.select(F.lit(VISITORS).alias("user_set"), F.col("user_id").try_cast("bigint").alias("user_id"),
                          utc_date_from_ms(F.col("ts")).alias("dt"))
    purchases = wide.select(F.lit(BUYERS).alias("user_set"), "user_id", F.col("create_date").alias("dt"))
    known = F.col("user_id").isNotNull() & F.col("dt").isNotNull()
    return visits.unionByName(purchases).where(known).groupBy("user_set", "dt").agg(
        F.theta_sketch_agg("user_id", lg_size).alias("users")).select("user_set", "users", "dt")


def _size(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")


def _visitors_before(days: DataFrame, starts: DataFrame, lg_size: int) -> DataFrame:
    """For each start date all visitors of earlier dates.  Both inputs have a few rows per date at most."""
    until = F.theta_union_agg("visitors", lg_size).over(
        Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = days.where(F.col("visitors").isNotNull()).select("dt", F.lit(True).alias("stored"), until.alias("users"))
    asked = starts.select(F.col("start").alias("dt"), F.lit(False).alias("stored"), F.lit(None).cast("binary").alias("users"))
    # A start sorts before the visitors of its own date.
    last = F.last("users", ignorenulls=True).over(Window.orderBy("dt", "stored"))
    return seen.unionByName(asked).withColumn("before", last).where(~F.col("stored")).select(
        F.col("dt").alias("start"), "before")


def windows(sketches: DataFrame, lengths: tuple[int, ...] = (1, 7, 30), lg_size: int = LG_SIZE) -> DataFrame:
    """Estimated users of the ``days`` up to every stored date, from the sketches alone."""
    of = lambda name: F.max(F.when(F.col("user_set") == name, F.col("users"))).alias(name)
    days = sketches.groupBy("dt").agg(of(VISITORS), of(BUYERS))
    reach = days.withColumn("days", F.explode(F.array(*map(F.lit, lengths)))).withColumn(
        "end_dt", F.explode(F.sequence("dt", F.date_add("dt", F.col("days") - 1))))
    held = reach.join(days.select(F.col("dt").alias("end_dt")), "end_dt", "left_semi").groupBy("end_dt", "days").agg(
        *[F.theta_union_agg(name, lg_size).alias(name) for name in (VISITORS, BUYERS)]
    ).withColumn("start", F.date_sub("end_dt", F.col("days") - 1))
    before = _visitors_before(days, held.select("start").distinct(), lg_size)
    visitors, buyers = F.col(VISITORS), F.col(BUYERS)
    return held.join(before, "start", "left").select(
        "end_dt", "days", _size(visitors).alias("visitors"), _size(buyers).alias("buyers"),
        _size(F.theta_intersection(visitors, buyers)).alias("visiting_buyers"),
        _size(F.coalesce(F.theta_difference(visitors, buyers), visitors)).alias("non_buyers"),
        _size(F.theta_intersection(visitors, F.col("before"))).alias("returning_visitors"))
