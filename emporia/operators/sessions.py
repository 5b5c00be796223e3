"""Sessions: cut each device's page views at session entries.

A session begins at a view whose ``last_page_id`` is null and holds the
device's following views (ordered by ts, log_partition, log_offset) up to the
next entry.  Views before a device's first entry belong to no session.

A device can send a large share of all traffic, so its views are never
ordered in one task.  Views are windowed per (device, time bucket); each
bucket is summarised by its last entry and its first view, and a window over
the per-device summaries (one row per non-empty bucket, bounded by the time
span) carries the open session and the next view across bucket borders.
Session totals are then plain grouped aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.timefmt import utc_date_from_ms

BUCKET_MS = 5 * 60 * 1000
SESSION_COLUMNS = [
    "log_partition", "log_offset", "mid", "dt", "session_start", "last_ts",
    "channel", "is_new", "user_id", "pages", "duration_ms", "bounce",
]


def timeline(views: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Views with their session and the device's next view.

    ``views`` are distinct page rows with non-null mid and ts.  Adds
    ``sess`` (struct ts, log_partition, log_offset of the session's entry, null
    outside sessions) and ``next_view`` (struct page_id, is_entry of the
    device's following view, null for its last view).
    """
    v = views.withColumn("is_entry", F.col("last_page_id").isNull()).withColumn(
        "bucket", F.floor(F.col("ts") / F.lit(bucket_ms))
    ).withColumn("pos", F.struct("ts", "log_partition", "log_offset"))

    in_bucket = Window.partitionBy("mid", "bucket").orderBy("ts", "log_partition", "log_offset")
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = v.withColumn(
        "entry_here", F.last(F.when(F.col("is_entry"), F.col("pos")), ignorenulls=True).over(upto)
    ).withColumn("next_here", F.lead(F.struct("page_id", "is_entry")).over(in_bucket))

    summary = v.groupBy("mid", "bucket").agg(
        F.max(F.when(F.col("is_entry"), F.col("pos"))).alias("last_entry"),
        F.min(F.struct("pos", "page_id", "is_entry")).alias("first_view"),
    )
    by_device = Window.partitionBy("mid").orderBy("bucket")
    summary = summary.select(
        "mid", "bucket",
        F.last("last_entry", ignorenulls=True).over(
            by_device.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("carried_entry"),
        F.lead(F.struct(F.col("first_view.page_id").alias("page_id"),
                        F.col("first_view.is_entry").alias("is_entry"))).over(by_device)
        .alias("next_bucket_view"),
    )
    out = v.join(summary, ["mid", "bucket"], "left")
    return out.select(
        *views.columns, "is_entry", "pos",
        F.coalesce("entry_here", "carried_entry").alias("sess"),
        F.coalesce("next_here", "next_bucket_view").alias("next_view"),
    )


def sessions(views: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per session, keyed by its entry's (log_partition, log_offset)."""
    tl = timeline(views, bucket_ms).where(F.col("sess").isNotNull())
    is_self = (F.col("log_partition") == F.col("sess.log_partition")) & (
        F.col("log_offset") == F.col("sess.log_offset")
    )
    agg = tl.groupBy("sess").agg(
        F.first("mid").alias("mid"),
        F.max("ts").alias("last_ts"),
        F.max(F.when(is_self, F.struct("channel", "is_new", "user_id"))).alias("entry"),
        F.count("*").alias("pages"),
        F.sum(F.coalesce(F.col("during_time"), F.lit(0))).alias("duration_ms"),
    )
    return agg.select(
        F.col("sess.log_partition").alias("log_partition"),
        F.col("sess.log_offset").alias("log_offset"),
        "mid",
        utc_date_from_ms(F.col("sess.ts")).alias("dt"),
        F.col("sess.ts").alias("session_start"),
        "last_ts",
        F.col("entry.channel").alias("channel"),
        F.col("entry.is_new").alias("is_new"),
        F.col("entry.user_id").alias("user_id"),
        F.col("pages").cast("bigint").alias("pages"),
        F.col("duration_ms").cast("bigint").alias("duration_ms"),
        (F.col("pages") == 1).alias("bounce"),
    )


def page_steps(views: DataFrame, start, end, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Page-to-page steps inside sessions whose date lies in [start, end]."""
    tl = timeline(views, bucket_ms)
    dt = utc_date_from_ms(F.col("sess.ts"))
    steps = tl.where(
        F.col("sess").isNotNull()
        & dt.between(F.lit(start), F.lit(end))
        & F.col("next_view").isNotNull()
        & ~F.col("next_view.is_entry")
        & F.col("page_id").isNotNull()
        & F.col("next_view.page_id").isNotNull()
    )
    return steps.groupBy(
        F.col("page_id").alias("source"), F.col("next_view.page_id").alias("target")
    ).agg(F.count("*").alias("value"))


def page_lists(views: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """The pages of every session in order, each as a list of one; views without a page are left out."""
    stays = timeline(views, bucket_ms).where(F.col("sess").isNotNull())
    ordered = F.array_sort(F.collect_list(F.when(F.col("page_id").isNotNull(), F.struct("pos", "page_id"))))
    return stays.groupBy("sess").agg(F.transform(ordered, lambda v: F.array(v["page_id"])).alias("pages")).select("pages")


def common_sequences(lists: DataFrame, min_percent: int = 1) -> DataFrame:
    """Sequences of two or more pages that at least ``min_percent`` percent of all sessions follow.

    ``lists`` is a stored table of ``page_lists``, which is read several times.  Other views may
    lie between the pages.  Prefix projection extends each common sequence by the pages that
    are common behind it.
    """
    long = lists.where(F.size("pages") > 1)
    total, count = lists.count(), long.count()
    least = max(-(-total * min_percent // 100), 1)
    if count < least:
        return lists.sparkSession.createDataFrame([], "pages array<string>, sessions bigint, share double")
    # Half a session below the least number, so that no rounding leaves out a sequence just as common.
    search = PrefixSpan(minSupport=(least - 0.5) / count, maxPatternLength=2**31 - 1, sequenceCol="pages")
    found = search.findFrequentSequentialPatterns(long).select(F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"))
    return found.where((F.size("pages") > 1) & (F.col("sessions") >= least)).withColumn(
        "share", F.col("sessions") / F.lit(total))
