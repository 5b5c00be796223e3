"""Reference SQL (DuckDB dialect) for item search and order-window reports.

Each constant states in plain SQL what the matching query of
``emporia.plans.searchjobs`` or ``reportjobs`` returns with its default
parameters (day 2025-03-15, keyword '青岚 手机', window 2025-03-24 ..
2025-03-30).  Tokens use RE2 syntax with the same meaning as the Java pattern
of ``emporia.functions.tokens``: one Han character, or a run of letters that
are not Han and decimal digits.
"""

from emporia.plans.cdcsql import ORDER_WIDE_BUILD_SQL

# One Han character, or a run of non-Han letters and decimal digits (RE2).
TOKEN_RE2 = r"\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+"

WIDE_CTE = f"""
WITH wide AS ({ORDER_WIDE_BUILD_SQL}),
q AS (SELECT list_distinct(regexp_extract_all(lower('青岚 手机'), '{TOKEN_RE2}')) AS toks),
matches AS (
  SELECT w.* FROM wide w, q
  WHERE w.create_date = DATE '2025-03-15' AND len(q.toks) > 0
    AND list_has_all(regexp_extract_all(lower(coalesce(w.sku_name, '')), '{TOKEN_RE2}'), q.toks)
),
win AS (SELECT * FROM wide WHERE create_date BETWEEN DATE '2025-03-24' AND DATE '2025-03-30')
"""

ITEM_MATCH_SQL = WIDE_CTE + "SELECT detail_id, order_id, sku_name FROM matches"

ITEM_DETAIL_TOTAL_SQL = WIDE_CTE + "SELECT count(*) AS total FROM matches"

ITEM_STATS_GENDER_SQL = WIDE_CTE + """
SELECT CASE WHEN user_gender = 'F' THEN '女' ELSE '男' END AS label,
       CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS amount
FROM matches WHERE user_gender IS NOT NULL GROUP BY 1
"""

ITEM_STATS_AGE_SQL = WIDE_CTE + """
, bands AS (SELECT * FROM (VALUES (1, '20岁以下'), (2, '20岁至29岁'), (3, '30岁以上')) b(band_no, label))
SELECT b.band_no, b.label, CAST(coalesce(sum(m.split_total_amount), 0) AS DECIMAL(26,2)) AS amount
FROM bands b LEFT JOIN matches m
  ON m.user_age IS NOT NULL
 AND b.band_no = CASE WHEN m.user_age < 20 THEN 1 WHEN m.user_age < 30 THEN 2 ELSE 3 END
GROUP BY b.band_no, b.label
"""

ITEM_TOKEN_INDEX_SQL = WIDE_CTE + f"""
, toks AS (
  SELECT create_date, detail_id,
         unnest(list_distinct(regexp_extract_all(lower(sku_name), '{TOKEN_RE2}'))) AS token
  FROM wide WHERE sku_name IS NOT NULL
)
SELECT create_date, token, count(*) AS lines, list_sort(list(DISTINCT detail_id)) AS detail_ids
FROM toks GROUP BY create_date, token
"""

REPORT_ORDER_TOTAL_SQL = WIDE_CTE + """
SELECT count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(26,2)) AS order_amount,
       count(DISTINCT user_id) AS order_user
FROM win
"""

REPORT_ORDERS_BY_AREA_SQL = WIDE_CTE + """
SELECT province_name, count(DISTINCT order_id) AS orders
FROM win WHERE province_name IS NOT NULL GROUP BY province_name
"""

ITEM_STATS_BY_FIELD_SQL = WIDE_CTE + """
SELECT CAST(user_age AS VARCHAR) AS value, count(*) AS lines,
       CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS amount
FROM matches WHERE user_age IS NOT NULL
GROUP BY user_age ORDER BY count(*) DESC, user_age LIMIT 100
"""

ITEM_DETAIL_PAGE_SQL = WIDE_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY create_time DESC, detail_id) AS row_no,
         detail_id, create_time, order_price, province_name, sku_name, sku_num, total_amount,
         user_age, user_gender
  FROM matches) WHERE row_no BETWEEN 1 AND 20
"""

# Dimension rows of sku_info from the snapshot, for the catalogue reports.
_SKU_CTE = """
, skus AS (
  SELECT id, json_extract_string(data, '$.category_name') AS category_name,
         json_extract_string(data, '$.spu_name') AS spu_name,
         json_extract_string(data, '$.tm_name') AS tm_name
  FROM snapshot_all WHERE op <> 'D' AND table_name = 'sku_info'
)
"""


def _wide_with_skus() -> str:
    """Window lines, the snapshot's sku rows, and both joined (SQL text)."""
    from emporia.plans.cdcsql import CHANGES_CTE

    return (
        CHANGES_CTE + _SKU_CTE
        + f", wide AS ({ORDER_WIDE_BUILD_SQL}),"
        + " win AS (SELECT * FROM wide WHERE create_date BETWEEN DATE '2025-03-24' AND DATE '2025-03-30')"
    )


REPORT_CATEGORY_SHARE_SQL = _wide_with_skus() + """
, per AS (
  SELECT s.category_name AS name, count(DISTINCT w.order_id) AS orders
  FROM win w JOIN skus s ON s.id = w.sku_id WHERE s.category_name IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT row_number() OVER (ORDER BY orders DESC, name) AS rank, name, orders FROM per
)
SELECT CAST(rank AS INTEGER) AS rank, name, orders FROM ranked WHERE rank <= 7
UNION ALL
SELECT 8, 'other', sum(orders) FROM ranked WHERE rank > 7 HAVING count(*) > 0
"""

REPORT_TOP_PRODUCTS_SQL = _wide_with_skus() + """
, per AS (
  SELECT s.spu_name AS name, CAST(sum(w.split_total_amount) AS DECIMAL(26,2)) AS amount
  FROM win w JOIN skus s ON s.id = w.sku_id WHERE s.spu_name IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC, name) AS INTEGER) AS rank, name, amount
  FROM per) WHERE rank <= 7
"""

REPORT_TOP_BRANDS_SQL = _wide_with_skus() + """
, per AS (
  SELECT s.tm_name AS name, CAST(sum(w.split_total_amount) AS DECIMAL(26,2)) AS amount
  FROM win w JOIN skus s ON s.id = w.sku_id WHERE s.tm_name IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC, name) AS INTEGER) AS rank, name, amount
  FROM per) WHERE rank <= 7
"""

_REG_CTE = """
, reg AS (
  SELECT id,
         CAST(TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS DATE)
           AS reg_date
  FROM snapshot_all WHERE op <> 'D' AND table_name = 'user_info'
)
"""


def _wide_with_users() -> str:
    from emporia.plans.cdcsql import CHANGES_CTE

    return (
        CHANGES_CTE + _REG_CTE
        + f", wide AS ({ORDER_WIDE_BUILD_SQL}),"
        + " win AS (SELECT * FROM wide WHERE create_date BETWEEN DATE '2025-03-24' AND DATE '2025-03-30')"
    )


REPORT_PAYING_USERS_SQL = _wide_with_users() + """
, buyers AS (SELECT DISTINCT user_id FROM win WHERE user_id IS NOT NULL)
SELECT count(*) FILTER (WHERE b.user_id IS NOT NULL) AS buyers,
       count(*) FILTER (WHERE b.user_id IS NULL) AS non_buyers
FROM reg r LEFT JOIN buyers b ON b.user_id = r.id
WHERE r.reg_date <= DATE '2025-03-30'
"""

REPORT_USER_TOTAL_SQL = _wide_with_users() + """
, firsts AS (SELECT user_id, min(create_date) AS first_date FROM wide
             WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT (SELECT count(*) FROM reg WHERE reg_date <= DATE '2025-03-30') AS user_total,
       (SELECT count(*) FROM reg WHERE reg_date BETWEEN DATE '2025-03-24' AND DATE '2025-03-30')
         AS new_user_count,
       (SELECT count(DISTINCT user_id) FROM wide WHERE create_date <= DATE '2025-03-30')
         AS order_user_total,
       (SELECT count(*) FROM firsts WHERE first_date BETWEEN DATE '2025-03-24' AND DATE '2025-03-30')
         AS new_order_user_count,
       (SELECT CASE WHEN count(DISTINCT user_id) > 0
                    THEN CAST(sum(split_total_amount) AS DOUBLE) / count(DISTINCT user_id) END
        FROM win) AS pct
"""

SINK_UPSERT_REPLAY_SQL = WIDE_CTE + """
SELECT create_date, detail_id, 1 AS copies FROM wide WHERE create_date = DATE '2025-03-15'
"""

SINK_APPEND_SQL = WIDE_CTE + """
SELECT create_date, detail_id, 2 AS copies FROM wide WHERE create_date = DATE '2025-03-15'
"""
