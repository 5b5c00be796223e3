"""Dimension lookups shared by the daily-active and order jobs.

Neither side carries a broadcast hint.  Spark broadcasts a dimension only when
its estimated size, and again under adaptive execution its measured size, is
below ``spark.sql.autoBroadcastJoinThreshold``; beyond that it runs a shuffle
join and splits skewed keys.  The province list (a few dozen rows) is always
broadcast that way, the growing user table only while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.timefmt import parse_date

USER_FIELDS = {"gender": "string", "birthday": "string", "create_time": "string"}


def users_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Typed user rows (id, gender, birthday, create_time text) of a dimension snapshot."""
    from emporia.functions.jsonpath import get

    d = F.col("data")
    return snapshot.where(F.col("table_name") == "user_info").select(
        "id",
        get(d, "$.gender").alias("gender"),
        parse_date(get(d, "$.birthday")).alias("birthday"),
        get(d, "$.create_time").alias("create_time"),
    )


def with_province(df: DataFrame, provinces: DataFrame, key: str,
                  columns: dict[str, str], key_expr=None) -> DataFrame:
    """Left join province columns (source name -> output name) on ``key``."""
    prov = provinces.select(
        F.col("id").alias("_prov_id"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    k = key_expr if key_expr is not None else F.col(key)
    return df.join(prov, k == F.col("_prov_id"), "left").drop("_prov_id")


def with_user(df: DataFrame, users: DataFrame, key: str, key_expr=None) -> DataFrame:
    """Left join ``_gender`` and ``_birthday`` of the user named by ``key``."""
    u = users.select(
        F.col("id").alias("_user_id"),
        F.col("gender").alias("_gender"),
        F.col("birthday").alias("_birthday"),
    )
    k = key_expr if key_expr is not None else F.col(key)
    return df.join(u, k == F.col("_user_id"), "left").drop("_user_id")
