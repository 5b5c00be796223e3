"""A stored search index over order lines, and answers ranked by relevance.

The index has two tables, both by day.  ``postings`` names, for every token, the item names
that hold it, in partitions dealt by token, so that a search opens only those of its own
tokens.  ``lines`` holds the order lines of each item name, numbered newest first in blocks
of ``BLOCK``, so that a page takes the first lines of a name without reading the others.

Relevance is BM25 over the day's order lines.  It depends on a line's item name only, so
names are scored, not lines, and only names that reach into a requested page are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions.tokens import token_set, tokens
from emporia.operators.search import requested

POSTINGS = ("token string, name_id bigint, sku_name string, name_tokens array<string>, name_lines bigint, "
            "create_date date, part int")
LINES = "name_id bigint, detail_id bigint, create_time timestamp, place bigint, block bigint, create_date date"
PARTS = 16
BLOCK = 1000
SATURATION, LENGTH_SHARE = 1.2, 0.75  # the usual BM25 constants k1 and b


def token_part(token: Column, parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(parts)).cast("int")


def _named(wide: DataFrame) -> DataFrame:
    return wide.where(F.col("create_date").isNotNull()).withColumn("name_id", F.xxhash64("sku_name")).withColumn(
        "name_tokens", tokens(F.col("sku_name"))).where(F.size("name_tokens") > 0)


def postings(wide: DataFrame, parts: int = PARTS) -> DataFrame:
    """Every token of a day with the item names that hold it, and how many lines were sold under each."""
    names = _named(wide).groupBy("create_date", "name_id", "sku_name").agg(
        F.any_value("name_tokens").alias("name_tokens"), F.count("*").alias("name_lines"))
    return names.withColumn("token", F.explode(F.array_distinct("name_tokens"))).select(
        "token", "name_id", "sku_name", "name_tokens", "name_lines", "create_date", token_part(F.col("token"), parts).alias("part"))


def lines(wide: DataFrame, block: int = BLOCK) -> DataFrame:
    """The lines of each item name and day, numbered from 0, newest first.

    Lines are numbered within their hour, and a row per hour tells how many are newer, so no
    task orders all lines of an item that sells a great deal.
    """
    sold = _named(wide).select("create_date", "name_id", "detail_id", "create_time",
                               F.floor(F.unix_seconds("create_time") / 3600).alias("hour"))
    hour = ["create_date", "name_id", "hour"]
    newest = Window.partitionBy(*hour).orderBy(F.desc("create_time"), "detail_id")
    newer = Window.partitionBy(*hour[:2]).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    before = sold.groupBy(*hour).agg(F.count("*").alias("n")).select(*hour, F.coalesce(F.sum("n").over(newer), F.lit(0)).alias("newer"))
    place = F.col("newer") + F.row_number().over(newest) - 1
    return sold.join(before, hour).withColumn("place", place.cast("bigint")).select(
        "name_id", "detail_id", "create_time", "place", F.floor(F.col("place") / block).alias("block"), "create_date")


def matching_names(stored: DataFrame, day, keyword: str, parts: int = PARTS) -> DataFrame:
    """The item names of ``day`` that hold every token of ``keyword``; reads only the parts of its tokens."""
    wanted = token_set(F.lit(keyword))
    held = stored.where((F.col("create_date") == F.lit(day).cast("date"))
                        & F.exists(wanted, lambda t: token_part(t, parts) == F.col("part"))
                        & F.array_contains(wanted, F.col("token")))
    return held.groupBy("name_id", "sku_name").agg(F.count("*").alias("found")).where(
        F.col("found") == F.size(wanted)).drop("found")


def _scored_names(queries: DataFrame, stored: DataFrame) -> DataFrame:
    """Names that match each query (day, q), with their score and the number of lines that rank higher."""
    per_name = stored.where(F.col("token") == F.col("name_tokens")[0])  # one of a name's postings
    days = per_name.groupBy(F.col("create_date").alias("day")).agg(
        F.sum("name_lines").alias("all_lines"),
        (F.sum(F.col("name_lines") * F.size("name_tokens")) / F.sum("name_lines")).alias("mean_size"))
    counts = stored.groupBy(F.col("create_date").alias("day"), "token").agg(F.sum("name_lines").alias("n"))
    # A token that occurs nowhere leaves its query without a match.
    weighed = queries.withColumn("token", F.explode("q")).join(counts, ["day", "token"]).join(days, "day")
    rarity = F.log(1 + (F.col("all_lines") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = weighed.groupBy("day", "q", "mean_size").agg(
        F.sort_array(F.collect_list(F.struct("token", rarity.alias("rarity")))).alias("terms"),
        F.min(F.struct("n", "token"))["token"].alias("token")).where(F.size("terms") == F.size("q"))
    names = weighed.join(stored.withColumnRenamed("create_date", "day"), ["day", "token"]).where(
        F.size(F.array_except("q", "name_tokens")) == 0)
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.size("name_tokens") / F.col("mean_size"))

    def term_score(total: Column, term: Column) -> Column:
        uses = F.size(F.filter("name_tokens", lambda t: t == term["token"]))
        return total + term["rarity"] * (1 + SATURATION) * uses / (uses + norm)

    names = names.withColumn("score", F.aggregate("terms", F.lit(0.0), term_score)).withColumn("rounded", F.round("score", 6))
    ranked, equal = Window.partitionBy("day", "q").orderBy(F.desc("rounded")), Window.partitionBy("day", "q", "rounded")
    higher = F.sum("name_lines").over(ranked) - F.sum("name_lines").over(equal)
    return names.select("day", "q", "name_id", "score", "rounded", higher.alias("higher"))


def answer(requests: DataFrame, stored: DataFrame, sold: DataFrame, block: int = BLOCK) -> DataFrame:
    """The lines of every requested page, most relevant first: search_id, row_no, detail_id, score."""
    page_no, size = F.coalesce("page_no", F.lit(1)).cast("bigint"), F.col("page_size").cast("bigint")
    asked = requested(requests).where(F.col("day").isNotNull() & (F.size("q") > 0) & (page_no >= 1) & (size >= 1)).select(
        "search_id", "day", "q", ((page_no - 1) * size).alias("after"), (page_no * size).alias("until"))
    queries = asked.groupBy("day", "q").agg(F.max("until").alias("until"))
    names = _scored_names(queries.select("day", "q"), stored).join(queries, ["day", "q"]).where("higher < until")
    wanted = F.col("until") - F.col("higher")
    sizes = sold.groupBy(F.col("create_date").alias("day"), "name_id").agg(F.max("block").alias("last"))
    blocks = F.explode(F.sequence(F.lit(0), F.least(F.floor((wanted - 1) / block), "last")))
    found = names.withColumn("wanted", wanted).join(sizes, ["day", "name_id"]).withColumn("block", blocks).join(
        sold.withColumnRenamed("create_date", "day"), ["day", "name_id", "block"]).where("place < wanted")
    order = Window.partitionBy("day", "q", "rounded").orderBy(F.desc("create_time"), "detail_id")
    found = found.withColumn("row_no", F.col("higher") + F.row_number().over(order)).select(
        "day", "q", "row_no", "detail_id", "score")
    return asked.join(found, ["day", "q"]).where((F.col("row_no") > F.col("after")) & (F.col("row_no") <= F.col("until"))).select(
        "search_id", "row_no", "detail_id", "score")


def read_index(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.schema(POSTINGS).parquet(f"{path}/postings"), spark.read.schema(LINES).parquet(f"{path}/lines"))
