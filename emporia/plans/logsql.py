"""Reference SQL (DuckDB dialect) for the behaviour-log queries.

Each constant states in plain SQL what the matching query of
``emporia.plans.logjobs``, ``daujobs``, ``reportjobs`` or ``qualityjobs``
returns, over the raw tables registered as views under their own names.  The
tests compare the Spark queries with them.
"""

# Distinct records, the body kept only when it is exactly one JSON object, and
# the classification flags every output uses.
LOG_RECORDS_CTE = """
WITH rec AS (
  SELECT DISTINCT log_partition, log_offset, arrived_at, value FROM app_log
), parsed AS (
  SELECT log_partition, log_offset, arrived_at, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM rec
), flagged AS (
  SELECT *,
         j IS NOT NULL AND json_extract(j, '$.err') IS NOT NULL
           AND json_type(json_extract(j, '$.err')) <> 'NULL' AS has_err,
         coalesce(json_type(json_extract(j, '$.common')) = 'OBJECT', false) AS has_common,
         coalesce(json_type(json_extract(j, '$.page')) = 'OBJECT', false) AS has_page,
         coalesce(json_type(json_extract(j, '$.start')) = 'OBJECT', false) AS has_start
  FROM parsed
), pages AS (
  SELECT log_partition, log_offset,
         json_extract_string(j, '$.common.mid') AS mid,
         json_extract_string(j, '$.common.uid') AS user_id,
         json_extract_string(j, '$.common.ar') AS province_id,
         json_extract_string(j, '$.common.ch') AS channel,
         json_extract_string(j, '$.common.is_new') AS is_new,
         json_extract_string(j, '$.common.md') AS model,
         json_extract_string(j, '$.common.os') AS operate_system,
         json_extract_string(j, '$.common.vc') AS version_code,
         json_extract_string(j, '$.page.page_id') AS page_id,
         json_extract_string(j, '$.page.last_page_id') AS last_page_id,
         json_extract_string(j, '$.page.item') AS page_item,
         json_extract_string(j, '$.page.item_type') AS page_item_type,
         TRY_CAST(json_extract_string(j, '$.page.during_time') AS BIGINT) AS during_time,
         TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts
  FROM flagged
  WHERE j IS NOT NULL AND NOT has_err AND has_common AND has_page
)
"""

LOG_PAGES_SQL = LOG_RECORDS_CTE + "SELECT * FROM pages"

SESSION_ENTRIES_SQL = LOG_RECORDS_CTE + "SELECT * FROM pages WHERE last_page_id IS NULL"

LOG_ERRORS_SQL = LOG_RECORDS_CTE + """
SELECT log_partition, log_offset,
       json_extract_string(j, '$.common.mid') AS mid,
       TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
       CAST(json_extract(j, '$.err') AS VARCHAR) AS err
FROM flagged WHERE has_err
"""

LOG_REJECTS_SQL = LOG_RECORDS_CTE + """
SELECT log_partition, log_offset,
       CASE WHEN j IS NULL THEN 'malformed' ELSE 'no_common' END AS reason, value
FROM flagged WHERE j IS NULL OR (NOT has_err AND NOT has_common)
"""

LOG_STARTS_SQL = LOG_RECORDS_CTE + """
SELECT log_partition, log_offset,
       json_extract_string(j, '$.common.mid') AS mid,
       json_extract_string(j, '$.common.uid') AS user_id,
       json_extract_string(j, '$.common.ar') AS province_id,
       json_extract_string(j, '$.common.ch') AS channel,
       json_extract_string(j, '$.common.is_new') AS is_new,
       json_extract_string(j, '$.common.md') AS model,
       json_extract_string(j, '$.common.os') AS operate_system,
       json_extract_string(j, '$.common.vc') AS version_code,
       json_extract_string(j, '$.start.entry') AS entry,
       TRY_CAST(json_extract_string(j, '$.start.open_ad_id') AS BIGINT) AS open_ad_id,
       TRY_CAST(json_extract_string(j, '$.start.loading_time') AS BIGINT) AS loading_time_ms,
       TRY_CAST(json_extract_string(j, '$.start.open_ad_ms') AS BIGINT) AS open_ad_ms,
       TRY_CAST(json_extract_string(j, '$.start.open_ad_skip_ms') AS BIGINT) AS open_ad_skip_ms,
       coalesce(TRY_CAST(json_extract_string(j, '$.start.ts') AS BIGINT),
                TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT)) AS ts
FROM flagged WHERE j IS NOT NULL AND NOT has_err AND has_common AND has_start
"""

LOG_ACTIONS_SQL = LOG_RECORDS_CTE + """
, arr AS (
  SELECT p.*, json_extract(f.j, '$.actions') AS a
  FROM pages p JOIN flagged f USING (log_partition, log_offset)
  WHERE json_type(json_extract(f.j, '$.actions')) = 'ARRAY'
), el AS (
  SELECT arr.*, CAST(i AS INTEGER) AS action_pos, json_extract(a, '$[' || (i - 1) || ']') AS e
  FROM arr, range(CAST(1 AS BIGINT), CAST(json_array_length(a) AS BIGINT) + 1) t(i)
)
SELECT log_partition, log_offset, action_pos, mid, user_id, province_id, channel, is_new,
       model, operate_system, version_code, page_id, last_page_id, page_item, page_item_type,
       during_time,
       json_extract_string(e, '$.action_id') AS action_id,
       json_extract_string(e, '$.item') AS action_item,
       coalesce(json_extract_string(e, '$.item_type'), json_extract_string(e, '$.item_tyep'))
         AS action_item_type,
       TRY_CAST(json_extract_string(e, '$.ts') AS BIGINT) AS ts
FROM el
"""

LOG_DISPLAYS_SQL = LOG_RECORDS_CTE + """
, arr AS (
  SELECT p.*, json_extract(f.j, '$.displays') AS a
  FROM pages p JOIN flagged f USING (log_partition, log_offset)
  WHERE json_type(json_extract(f.j, '$.displays')) = 'ARRAY'
), el AS (
  SELECT arr.*, CAST(i AS INTEGER) AS display_pos, json_extract(a, '$[' || (i - 1) || ']') AS e
  FROM arr, range(CAST(1 AS BIGINT), CAST(json_array_length(a) AS BIGINT) + 1) t(i)
)
SELECT log_partition, log_offset, display_pos, mid, user_id, province_id, channel, is_new,
       model, operate_system, version_code, page_id, last_page_id, page_item, page_item_type,
       during_time,
       coalesce(json_extract_string(e, '$.display_type'), json_extract_string(e, '$.query'))
         AS display_type,
       json_extract_string(e, '$.item') AS display_item,
       json_extract_string(e, '$.item_type') AS display_item_type,
       TRY_CAST(json_extract_string(e, '$.order') AS BIGINT) AS display_order,
       TRY_CAST(json_extract_string(e, '$.pos_id') AS BIGINT) AS display_pos_id,
       ts
FROM el
"""

LOG_SPLIT_SQL = "WITH " + ", ".join(
    f"{name} AS ({sql})" for name, sql in [
        ("e", LOG_ERRORS_SQL), ("p", LOG_PAGES_SQL), ("a", LOG_ACTIONS_SQL),
        ("d", LOG_DISPLAYS_SQL), ("s", LOG_STARTS_SQL), ("r", LOG_REJECTS_SQL),
    ]
) + """
SELECT 'error' AS output, count(*) AS rows FROM e
UNION ALL SELECT 'page', count(*) FROM p
UNION ALL SELECT 'action', count(*) FROM a
UNION ALL SELECT 'display', count(*) FROM d
UNION ALL SELECT 'start', count(*) FROM s
UNION ALL SELECT 'reject', count(*) FROM r
"""

# UTC day and two-digit hour of epoch milliseconds, by integer arithmetic.
_DT = "(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER))"
_HR = "lpad(CAST(CAST(floor(((ts % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) AS VARCHAR), 2, '0')"

FIRST_ENTRIES_CTE = LOG_RECORDS_CTE + f"""
, entries AS (
  SELECT *, {_DT} AS dt, {_HR} AS hr FROM pages
  WHERE last_page_id IS NULL AND mid IS NOT NULL AND ts IS NOT NULL
), first_entries AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, mid
      ORDER BY ts, page_id NULLS LAST, log_partition, log_offset) AS rn
    FROM entries) WHERE rn = 1
)
"""

DAU_TOTAL_SQL = FIRST_ENTRIES_CTE + """
SELECT DATE '2025-03-15' AS dt, count(*) AS total FROM first_entries WHERE dt = DATE '2025-03-15'
"""

DAU_BY_HOUR_SQL = FIRST_ENTRIES_CTE + """
SELECT hr, count(*) AS devices FROM first_entries WHERE dt = DATE '2025-03-15' GROUP BY hr
"""

DAU_REALTIME_SQL = FIRST_ENTRIES_CTE + """
, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hr FROM range(24) t(h))
SELECT h.hr,
       count(*) FILTER (WHERE f.dt = DATE '2025-03-15') AS today,
       count(*) FILTER (WHERE f.dt = DATE '2025-03-14') AS yesterday,
       (SELECT count(*) FROM first_entries WHERE dt = DATE '2025-03-15') AS today_total
FROM hours h LEFT JOIN first_entries f ON f.hr = h.hr AND f.dt IN (DATE '2025-03-15', DATE '2025-03-14')
GROUP BY h.hr
"""

# Report window for as_of 2025-03-31 and 7 days: 2025-03-24 .. 2025-03-30.
WINDOW_PAGES_CTE = LOG_RECORDS_CTE + f"""
, wpages AS (
  SELECT *, {_DT} AS dt FROM pages
  WHERE {_DT} BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
), days AS (
  SELECT DATE '2025-03-24' + CAST(i AS INTEGER) AS dt FROM range(7) t(i)
)
"""

REPORT_PV_DAILY_SQL = WINDOW_PAGES_CTE + """
SELECT d.dt, count(p.log_offset) AS pv FROM days d LEFT JOIN wpages p USING (dt) GROUP BY d.dt
"""

REPORT_UV_DAILY_SQL = WINDOW_PAGES_CTE + """
SELECT d.dt, count(DISTINCT p.mid) AS uv FROM days d LEFT JOIN wpages p USING (dt) GROUP BY d.dt
"""

REPORT_VISIT_TOTAL_SQL = WINDOW_PAGES_CTE + """
SELECT count(*) AS pv_count, count(DISTINCT mid) AS uv_count,
       count(DISTINCT CASE WHEN is_new = '1' THEN mid END) AS new_count
FROM wpages
"""

REPORT_CHANNEL_PV_SQL = WINDOW_PAGES_CTE + """
SELECT channel, count(*) AS pv FROM wpages WHERE channel IS NOT NULL GROUP BY channel
"""

REPORT_FUNNEL_SQL = WINDOW_PAGES_CTE + """
, stages AS (
  SELECT * FROM (VALUES (1, 'home'), (2, 'good_detail'), (3, 'cart'), (4, 'trade'), (5, 'payment'))
    s(stage_no, stage)
)
SELECT s.stage_no, s.stage, count(DISTINCT p.user_id) AS users
FROM stages s LEFT JOIN wpages p ON p.page_id = s.stage AND p.user_id IS NOT NULL AND p.user_id <> ''
GROUP BY s.stage_no, s.stage
"""

LOG_ARRIVAL_LAG_SQL = LOG_RECORDS_CTE + f"""
, t AS (
  SELECT arrived_at, TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts
  FROM flagged WHERE j IS NOT NULL
), l AS (
  SELECT {_DT} AS dt, epoch_ms(arrived_at) - ts AS lag FROM t WHERE ts IS NOT NULL
)
SELECT dt,
       CASE WHEN lag < 0 THEN 'ahead' WHEN lag <= 60000 THEN 'seconds'
            WHEN lag <= 3600000 THEN 'minutes' WHEN lag <= 86400000 THEN 'hours'
            ELSE 'days' END AS bucket,
       count(*) AS records, max(lag) AS max_lag_ms
FROM l GROUP BY ALL
"""

DELIVERY_DUPLICATES_SQL = """
WITH src AS (
  SELECT 'app_log' AS source, log_partition, log_offset, value FROM app_log
  UNION ALL
  SELECT 'db_changes', log_partition, log_offset, value FROM db_changes
), per_offset AS (
  SELECT source, log_partition, log_offset, count(*) AS n, any_value(coalesce(value, '<null>')) AS body
  FROM src GROUP BY ALL
)
SELECT source, log_partition, sum(n) AS rows, count(*) AS offsets,
       sum(n) - count(*) AS replays, count(*) - count(DISTINCT body) AS repeats
FROM per_offset GROUP BY ALL
"""


def _with_users(prefix_cte: str) -> str:
    from emporia.plans.cdcsql import CHANGES_CTE

    return prefix_cte + ", " + CHANGES_CTE.strip()[len("WITH"):]


_AGE_AT_DT = (
    "CAST(year(f.dt) - year(u.birthday) - CASE WHEN month(f.dt) * 100 + day(f.dt)"
    " < month(u.birthday) * 100 + day(u.birthday) THEN 1 ELSE 0 END AS INTEGER)"
)

DAU_BUILD_SQL = _with_users(FIRST_ENTRIES_CTE) + f"""
SELECT f.mid, f.user_id, f.province_id, f.channel, f.is_new, f.model, f.operate_system,
       f.version_code, f.page_id, f.page_item, f.page_item_type, f.during_time,
       u.gender AS user_gender, {_AGE_AT_DT} AS user_age,
       p.name AS province_name, p.iso_code AS province_iso_code,
       p.iso_3166_2 AS province_3166_2, p.area_code AS province_area_code,
       f.dt, f.hr, f.ts
FROM first_entries f
LEFT JOIN users u ON u.id = TRY_CAST(f.user_id AS BIGINT)
LEFT JOIN base_province p ON p.id = TRY_CAST(trim(f.province_id) AS BIGINT)
"""


# Sessions: a running count of entry views per device numbers the sessions;
# views before the first entry (count 0) belong to none.
SESSIONS_CTE = LOG_RECORDS_CTE + f"""
, views AS (
  SELECT *, sum(CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END) OVER (
           PARTITION BY mid ORDER BY ts, log_partition, log_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess_no,
         lead(page_id) OVER (PARTITION BY mid ORDER BY ts, log_partition, log_offset) AS next_page,
         lead(last_page_id IS NULL) OVER (PARTITION BY mid ORDER BY ts, log_partition, log_offset)
           AS next_is_entry
  FROM pages WHERE mid IS NOT NULL AND ts IS NOT NULL
), sess AS (
  SELECT mid, sess_no,
         arg_min_null(log_partition, (ts, log_partition, log_offset)) AS log_partition,
         arg_min_null(log_offset, (ts, log_partition, log_offset)) AS log_offset,
         min(ts) AS session_start, max(ts) AS last_ts,
         arg_min_null(channel, (ts, log_partition, log_offset)) AS channel,
         arg_min_null(is_new, (ts, log_partition, log_offset)) AS is_new,
         arg_min_null(user_id, (ts, log_partition, log_offset)) AS user_id,
         count(*) AS pages, sum(coalesce(during_time, 0)) AS duration_ms
  FROM views WHERE sess_no > 0 GROUP BY mid, sess_no
), sessions AS (
  SELECT log_partition, log_offset, mid,
         (DATE '1970-01-01' + CAST(floor(session_start / 86400000) AS INTEGER)) AS dt,
         session_start, last_ts, channel, is_new, user_id, pages,
         CAST(duration_ms AS BIGINT) AS duration_ms, pages = 1 AS bounce
  FROM sess
)
"""

SESSIONS_BUILD_SQL = SESSIONS_CTE + "SELECT * FROM sessions"

REPORT_CHANNEL_BOUNCE_SQL = SESSIONS_CTE + """
SELECT channel, count(*) AS sessions, count(*) FILTER (WHERE bounce) AS bounces,
       CAST(count(*) FILTER (WHERE bounce) AS DOUBLE) / count(*) AS bounce_rate
FROM sessions WHERE dt BETWEEN DATE '2025-03-24' AND DATE '2025-03-30' AND channel IS NOT NULL
GROUP BY channel
"""

REPORT_NEW_VS_RETURNING_SQL = SESSIONS_CTE + """
SELECT CASE WHEN is_new = '1' THEN 'new' ELSE 'old' END AS visitor_type,
       count(*) AS sessions, sum(pages) AS pv, count(DISTINCT mid) AS uv,
       CAST(count(*) FILTER (WHERE bounce) AS DOUBLE) / count(*) AS bounce_rate,
       avg(duration_ms) AS avg_duration_ms, CAST(sum(pages) AS DOUBLE) / count(*) AS avg_pages
FROM sessions WHERE dt BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
GROUP BY 1
"""

REPORT_PAGE_PATH_SQL = SESSIONS_CTE + """
, in_window AS (
  SELECT mid, sess_no FROM sess
  WHERE (DATE '1970-01-01' + CAST(floor(session_start / 86400000) AS INTEGER))
        BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
)
SELECT v.page_id AS source, v.next_page AS target, count(*) AS value
FROM views v JOIN in_window w USING (mid, sess_no)
WHERE v.next_is_entry = false AND v.page_id IS NOT NULL AND v.next_page IS NOT NULL
GROUP BY 1, 2
"""

DAILY_KPIS_SQL = _with_users(FIRST_ENTRIES_CTE) + f"""
, wide AS ({{wide}}),
traffic AS (
  SELECT {_DT} AS dt, count(*) AS pv, count(DISTINCT mid) AS uv FROM pages
  WHERE ts IS NOT NULL GROUP BY 1
), dau AS (SELECT dt, count(*) AS dau FROM first_entries GROUP BY dt),
sales AS (
  SELECT create_date AS dt, count(DISTINCT order_id) AS orders,
         sum(split_total_amount) AS order_amount, count(DISTINCT user_id) AS buyers
  FROM wide GROUP BY 1
), days AS (SELECT dt FROM traffic UNION SELECT dt FROM sales)
SELECT d.dt, coalesce(t.pv, 0) AS pv, coalesce(t.uv, 0) AS uv, coalesce(a.dau, 0) AS dau,
       coalesce(s.orders, 0) AS orders,
       CAST(coalesce(s.order_amount, 0) AS DECIMAL(26,2)) AS order_amount,
       coalesce(s.buyers, 0) AS buyers
FROM days d LEFT JOIN traffic t USING (dt) LEFT JOIN dau a USING (dt) LEFT JOIN sales s USING (dt)
"""


def _daily_kpis_sql() -> str:
    from emporia.plans.cdcsql import ORDER_WIDE_BUILD_SQL

    return DAILY_KPIS_SQL.replace("{wide}", ORDER_WIDE_BUILD_SQL)


DAILY_KPIS_SQL = _daily_kpis_sql()

DAU_REENRICH_SQL = "SELECT dt, mid, user_gender, user_age, province_name, province_iso_code, " \
    "province_3166_2, province_area_code FROM (" + DAU_BUILD_SQL + ")"

STREAM_DAU_BY_HOUR_SQL = FIRST_ENTRIES_CTE + """
SELECT dt, hr, count(*) AS devices FROM first_entries GROUP BY dt, hr
"""
