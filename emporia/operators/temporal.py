"""As-of joins: facts with the values that a dimension had at their own time.

A fact takes the latest version of its key that began no later than the fact.  Facts and
versions are ordered together, per key and stretch of time, and a summary of one row for
each stretch carries the last version on to later ones.  So a key with a large share of
all facts, or with very many versions, is spread over many tasks, and no fact is compared
with more than one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.jsonpath import get
from emporia.functions.timefmt import completed_years, parse_date, utc_date_of
from emporia.operators.orders import MONEY

STRETCH_SECONDS = 3600


def as_of(facts: DataFrame, key: str, at: str, history: DataFrame, values: list[str],
          stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """``facts`` with the ``values`` of the version of ``key`` that was valid at time ``at``, else nulls.

    ``history`` has id, log_offset, valid_from, valid_to (null: still valid) and the values.
    """
    version = F.struct("valid_from", "log_offset", "valid_to", *values).alias("version")
    begun = history.where(F.col("id").isNotNull()).select(
        F.col("id").alias("key"), F.col("valid_from").alias("time"), version)
    asked = facts.select(F.col(key).alias("key"), F.col(at).alias("time"), F.struct(*facts.columns).alias("fact"))
    rows = begun.unionByName(asked, allowMissingColumns=True).withColumn(
        "stretch", F.floor(F.unix_seconds("time") / F.lit(stretch_seconds)))

    # Nulls sort first: a version that begins at a fact's own time counts for it.
    inside = Window.partitionBy("key", "stretch").orderBy("time", F.col("fact").isNotNull(), "version.log_offset")
    rows = rows.withColumn("here", F.last("version", ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("key", "stretch").agg(F.max("version").alias("last")).select(
        F.col("key").alias("_key"), F.col("stretch").alias("_stretch"),
        F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    same = F.col("key").eqNullSafe(F.col("_key")) & F.col("stretch").eqNullSafe(F.col("_stretch"))
    found = rows.where(F.col("fact").isNotNull()).join(carried, same, "left").withColumn(
        "held", F.coalesce("here", "carried"))
    valid = F.col("key").isNotNull() & (F.col("held.valid_to").isNull() | (F.col("held.valid_to") > F.col("time")))
    return found.select("fact.*", *[F.when(valid, F.col(f"held.{v}")).alias(v) for v in values])


def order_attributes(wide: DataFrame, history: DataFrame) -> DataFrame:
    """Order lines with the attributes that their product and buyer had when they were ordered.

    ``history`` is the table of ``cdc.dim_history``.
    """
    def versions(table: str, **fields: str) -> DataFrame:
        rows = history.where(F.col("table_name") == table).withColumn("image", F.try_parse_json("data"))
        return rows.select("id", "log_offset", "valid_from", "valid_to", *[
            get(F.col("image"), f"$.{field}", MONEY if field == "price" else "string").alias(name)
            for name, field in fields.items()])

    lines = wide.select("detail_id", "sku_id", "user_id", "create_time")
    products = versions("sku_info", list_price="price", tm_name="tm_name", category_name="category_name")
    buyers = versions("user_info", user_level="user_level", user_gender="gender", birthday="birthday")
    found = as_of(lines, "sku_id", "create_time", products, ["list_price", "tm_name", "category_name"])
    found = as_of(found, "user_id", "create_time", buyers, ["user_level", "user_gender", "birthday"])
    age = completed_years(parse_date(F.col("birthday")), utc_date_of(F.col("create_time")))
    return found.withColumn("user_age", age).drop("birthday")
