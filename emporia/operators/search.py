"""Item search over the wide order table: keyword match, pages and statistics.

A line matches a keyword query when the query has at least one token and every
query token is among the tokens of the line's ``sku_name`` (see
``emporia.functions.tokens``).  Single queries filter one day of the table.
A table of requests is answered at once over the distinct item names of each
day: each distinct (day, token set) query is joined only to the names holding
its rarest token, and candidates are verified against the full token set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.tokens import matches_all, token_set, tokens

AMOUNT = "decimal(26,2)"
DETAIL_COLUMNS = [
    "detail_id", "create_time", "order_price", "province_name", "sku_name",
    "sku_num", "total_amount", "user_age", "user_gender",
]
STAT_FIELDS = ("user_age", "user_gender")
AGE_BANDS = [(1, "20岁以下"), (2, "20岁至29岁"), (3, "30岁以上")]  # below 20, 20 to 29, 30 and above
GENDER_FEMALE = "女"  # label for code F
GENDER_OTHER = "男"  # label for every other non-null code
TOP_GROUPS = 100


def matching_lines(wide: DataFrame, day, keyword: str | None) -> DataFrame:
    """Wide rows of ``day`` whose sku_name holds every token of ``keyword``."""
    q = token_set(F.lit(keyword).cast("string"))
    return wide.where(F.col("create_date") == F.lit(day).cast("date")).where(
        matches_all(q, tokens(F.col("sku_name")))
    )


def detail_page(matches: DataFrame, page_no: int | None = 1, page_size: int = 20) -> DataFrame:
    """Rows ``(page_no-1)*page_size+1 .. page_no*page_size`` of the matches, newest first.

    Only the requested page is ever gathered: Spark keeps the top
    ``page_no * page_size`` rows per task and merges them.
    """
    page_no = 1 if page_no is None else int(page_no)
    spark = matches.sparkSession
    if page_no < 1 or page_size is None or int(page_size) < 1:
        return spark.createDataFrame([], _detail_schema(matches))
    skip = (page_no - 1) * int(page_size)
    order = [F.col("create_time").desc(), F.col("detail_id").asc()]
    page = matches.select(*DETAIL_COLUMNS).orderBy(*order).offset(skip).limit(int(page_size))
    # The page holds at most ``page_size`` rows, so numbering it in one window is bounded.
    w = Window.orderBy(*order)
    return page.select(
        (F.row_number().over(w) + F.lit(skip)).cast("bigint").alias("row_no"), *DETAIL_COLUMNS
    )


def _detail_schema(matches: DataFrame):
    from pyspark.sql.types import LongType, StructField, StructType

    fields = [StructField("row_no", LongType())]
    fields += [matches.schema[c] for c in DETAIL_COLUMNS]
    return StructType(fields)


def detail_total(matches: DataFrame) -> DataFrame:
    """Exact number of matches; one row, zero when none."""
    return matches.agg(F.count("*").cast("bigint").alias("total"))


def stats_by_field(matches: DataFrame, field: str = "user_age", top: int = TOP_GROUPS) -> DataFrame:
    """Lines and spend per raw value of ``field``; the ``top`` groups by line count."""
    if field not in STAT_FIELDS:
        raise ValueError(f"field must be one of {STAT_FIELDS}, not {field!r}")
    grouped = matches.where(F.col(field).isNotNull()).groupBy(field).agg(
        F.count("*").alias("lines"),
        F.sum("split_total_amount").cast(AMOUNT).alias("amount"),
    )
    return grouped.orderBy(F.col("lines").desc(), F.col(field).asc()).limit(top).select(
        F.col(field).cast("string").alias("value"), "lines", "amount"
    )


def stats_gender(matches: DataFrame) -> DataFrame:
    """Spend under two labels: F, and every other non-null gender code."""
    label = F.when(F.col("user_gender") == "F", GENDER_FEMALE).otherwise(GENDER_OTHER)
    return matches.where(F.col("user_gender").isNotNull()).groupBy(label.alias("label")).agg(
        F.sum("split_total_amount").cast(AMOUNT).alias("amount")
    )


def stats_age(matches: DataFrame) -> DataFrame:
    """Spend in three age bands, always three rows in band order, zero-filled."""
    spark = matches.sparkSession
    band = F.when(F.col("user_age") < 20, 1).when(F.col("user_age") < 30, 2).otherwise(3)
    sums = matches.where(F.col("user_age").isNotNull()).groupBy(band.alias("band_no")).agg(
        F.sum("split_total_amount").alias("amount")
    )
    bands = spark.createDataFrame(AGE_BANDS, "band_no int, label string")
    return bands.join(sums, "band_no", "left").select(
        F.col("band_no").cast("int"), "label",
        F.coalesce(F.col("amount"), F.lit(0)).cast(AMOUNT).alias("amount"),
    ).orderBy("band_no")


def token_index(wide: DataFrame) -> DataFrame:
    """Inverted index: per (create_date, token) the lines whose sku_name has it."""
    exploded = wide.select(
        "create_date", "detail_id", F.explode(F.array_distinct(tokens(F.col("sku_name")))).alias("token")
    )
    return exploded.groupBy("create_date", "token").agg(
        F.count("*").alias("lines"),
        F.array_sort(F.collect_set("detail_id")).alias("detail_ids"),
    )


def requested(requests: DataFrame) -> DataFrame:
    """Requests with their ``day`` (null unless exactly yyyy-MM-dd) and token set ``q``."""
    valid_day = F.col("search_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return requests.select(
        "search_id", "page_no", "page_size", "stat_field",
        F.when(valid_day, F.try_to_date(F.col("search_date"), "yyyy-MM-dd")).alias("day"),
        token_set(F.col("keyword")).alias("q"),
    )


def _answers(requests: DataFrame, wide: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Each request with the ``measures`` (sums or counts) of its matching lines, null without any.

    Lines are summed per day and item name first, so a common query meets each
    distinct name once, however many lines were sold.
    """
    names = wide.where(F.col("sku_name").isNotNull()).groupBy(
        F.col("create_date").alias("day"), "sku_name"
    ).agg(*[m.alias(name) for name, m in measures.items()])
    names = names.withColumn("name_tokens", F.array_distinct(tokens(F.col("sku_name"))))
    postings = names.withColumn("token", F.explode("name_tokens"))
    freq = postings.groupBy("day", "token").agg(F.count("*").alias("df"))

    queries = requests.where(F.col("day").isNotNull() & (F.size("q") > 0)).select("day", "q").distinct()
    # A token that occurs nowhere leaves its query without a count, hence without candidates.
    rarest = queries.withColumn("token", F.explode("q")).join(freq, ["day", "token"], "left").groupBy(
        "day", "q").agg(F.min(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "token"))["token"].alias("token"))
    matches = rarest.join(postings, ["day", "token"]).where(F.size(F.array_except("q", "name_tokens")) == 0)
    sums = matches.groupBy("day", "q").agg(*[F.sum(name).alias(name) for name in measures])
    return requests.join(sums, ["day", "q"], "left")


def search_batch(requests: DataFrame, wide: DataFrame) -> DataFrame:
    """Answer a table of requests: total matches, their spend and the page size.

    ``requests`` has search_id, search_date, keyword, page_no, page_size, stat_field.
    """
    out = _answers(requested(requests), wide, {
        "total": F.count("*"), "amount": F.sum("split_total_amount"),
    }).select(
        "search_id", "page_no", "page_size",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.col("amount"), F.lit(0)).cast(AMOUNT).alias("amount"),
    )
    page_no = F.coalesce(F.col("page_no"), F.lit(1)).cast("bigint")
    size = F.col("page_size").cast("bigint")
    remaining = F.greatest(F.lit(0).cast("bigint"), F.col("total") - (page_no - 1) * size)
    page_rows = (
        F.when(page_no < 1, F.lit(0).cast("bigint"))
        .when(F.col("page_size").isNull(), F.lit(None).cast("bigint"))
        .otherwise(F.least(size, remaining))
    )
    return out.select("search_id", "total", "amount", page_rows.alias("page_rows"))


def stats_batch(requests: DataFrame, wide: DataFrame) -> DataFrame:
    """Answer the statistics part of a table of requests: spend per label.

    ``stat_field`` 'gender' gives the labels with matching lines, 'age' always all
    three bands; any other value gives no rows.
    """
    gender, age = F.col("user_gender"), F.col("user_age")
    groups = {  # name: (label, its lines)
        "female": (GENDER_FEMALE, gender == "F"), "other": (GENDER_OTHER, gender != "F"),
        "band1": (AGE_BANDS[0][1], age < 20), "band2": (AGE_BANDS[1][1], age.between(20, 29)),
        "band3": (AGE_BANDS[2][1], age >= 30),
    }
    measures = {}
    for name, (_, lines) in groups.items():
        measures[f"{name}_lines"] = F.count_if(lines)
        measures[f"{name}_amount"] = F.sum(F.when(lines, F.col("split_total_amount")))

    def labelled(names):
        return F.array(*[F.struct(
            F.lit(groups[n][0]).alias("label"), F.coalesce(f"{n}_lines", F.lit(0)).alias("lines"),
            F.coalesce(F.col(f"{n}_amount"), F.lit(0)).cast(AMOUNT).alias("amount")) for n in names])

    asked = requested(requests).where(F.col("stat_field").isin("gender", "age"))
    genders = F.filter(labelled(["female", "other"]), lambda g: g["lines"] > 0)
    rows = F.when(F.col("stat_field") == "gender", genders).otherwise(labelled(["band1", "band2", "band3"]))
    return _answers(asked, wide, measures).select("search_id", F.explode(rows).alias("row")).select(
        "search_id", "row.label", "row.amount")
