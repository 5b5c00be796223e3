"""Reference SQL (DuckDB dialect) for the change-capture and order queries.

Each constant states in plain SQL what the matching query of
``emporia.plans.cdcjobs`` returns, over the raw tables registered as views
under their own names.  The tests compare the Spark queries with them.
"""

# Distinct change records with a row, their op, id and routing flags.
CHANGES_CTE = """
WITH crec AS (
  SELECT DISTINCT log_partition, log_offset, arrived_at, value FROM db_changes
), cparsed AS (
  SELECT log_partition, log_offset, arrived_at,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM crec
), changes AS (
  SELECT log_partition, log_offset, arrived_at,
         json_extract_string(j, '$.table') AS table_name,
         CASE json_extract_string(j, '$.type')
           WHEN 'insert' THEN 'I' WHEN 'bootstrap-insert' THEN 'I'
           WHEN 'update' THEN 'U' WHEN 'delete' THEN 'D' END AS op,
         TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS id,
         json_extract(j, '$.data') AS data
  FROM cparsed WHERE j IS NOT NULL
), typed AS (
  SELECT * FROM changes WHERE op IS NOT NULL
), dims AS (
  SELECT * FROM typed c WHERE EXISTS (
    SELECT 1 FROM cdc_routes r
    WHERE r.kind = 'dim' AND r.table_name = c.table_name
      AND (r.added_at IS NULL OR r.added_at <= c.arrived_at))
), snapshot_all AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY log_offset DESC) AS rn
    FROM dims) WHERE rn = 1
), users AS (
  SELECT id, json_extract_string(data, '$.gender') AS gender,
         TRY_CAST(json_extract_string(data, '$.birthday') AS DATE) AS birthday
  FROM snapshot_all WHERE op <> 'D' AND table_name = 'user_info'
)
"""


def _age(birthday: str, as_of: str) -> str:
    """Completed years from ``birthday`` to ``as_of`` (SQL text)."""
    return (
        f"CAST(year({as_of}) - year({birthday}) - CASE WHEN month({as_of}) * 100 + day({as_of})"
        f" < month({birthday}) * 100 + day({birthday}) THEN 1 ELSE 0 END AS INTEGER)"
    )


DIM_SNAPSHOT_SQL = CHANGES_CTE + """
SELECT table_name, id, op, CAST(data AS VARCHAR) AS data FROM snapshot_all WHERE op <> 'D'
"""

DIM_SNAPSHOT_KEEP_DELETED_SQL = CHANGES_CTE + """
SELECT table_name, id, op, CAST(data AS VARCHAR) AS data FROM snapshot_all
"""

USER_AGE_AS_OF_SQL = CHANGES_CTE + """
, user_rows AS (
  SELECT id AS user_id,
         TRY_CAST(json_extract_string(data, '$.birthday') AS DATE) AS birthday,
         json_extract_string(data, '$.gender') AS gender
  FROM snapshot_all WHERE op <> 'D' AND table_name = 'user_info'
)
SELECT user_id, birthday, gender,
       CAST(year(DATE '2025-03-31') - year(birthday)
            - CASE WHEN month(DATE '2025-03-31') * 100 + day(DATE '2025-03-31')
                        < month(birthday) * 100 + day(birthday) THEN 1 ELSE 0 END AS INTEGER) AS age
FROM user_rows
"""

ORDER_LINES_TYPED_SQL = CHANGES_CTE + """
, ins AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) AS rn
    FROM typed WHERE table_name = 'order_detail' AND op = 'I') WHERE rn = 1
)
SELECT id,
       TRY_CAST(json_extract_string(data, '$.order_id') AS BIGINT) AS order_id,
       TRY_CAST(json_extract_string(data, '$.sku_id') AS BIGINT) AS sku_id,
       TRY_CAST(json_extract_string(data, '$.order_price') AS DECIMAL(16,2)) AS order_price,
       TRY_CAST(json_extract_string(data, '$.sku_num') AS BIGINT) AS sku_num,
       json_extract_string(data, '$.sku_name') AS sku_name,
       TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
       TRY_CAST(json_extract_string(data, '$.split_total_amount') AS DECIMAL(16,2)) AS split_total_amount,
       TRY_CAST(json_extract_string(data, '$.split_activity_amount') AS DECIMAL(16,2)) AS split_activity_amount,
       TRY_CAST(json_extract_string(data, '$.split_coupon_amount') AS DECIMAL(16,2)) AS split_coupon_amount
FROM ins
"""

ORDER_STATUS_CURRENT_SQL = CHANGES_CTE + """
, o AS (SELECT * FROM typed WHERE table_name = 'order_info')
SELECT id AS order_id,
       json_extract_string(data, '$.order_status') AS order_status,
       TRY_STRPTIME(json_extract_string(data, '$.operate_time'), '%Y-%m-%d %H:%M:%S') AS operate_time,
       op = 'D' AS deleted,
       changes
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS changes
  FROM o) WHERE rn = 1
"""

ORDER_MATCH_STATUS_SQL = CHANGES_CTE + """
, h AS (
  SELECT DISTINCT id FROM typed WHERE table_name = 'order_info' AND op = 'I'
), l AS (
  SELECT id AS detail_id, order_id FROM (
    SELECT id, TRY_CAST(json_extract_string(data, '$.order_id') AS BIGINT) AS order_id,
           row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) AS rn
    FROM typed WHERE table_name = 'order_detail' AND op = 'I') WHERE rn = 1
)
SELECT coalesce(h.id, l.order_id) AS order_id, l.detail_id,
       CASE WHEN h.id IS NOT NULL AND l.detail_id IS NOT NULL THEN 'matched'
            WHEN h.id IS NOT NULL THEN 'header_only' ELSE 'line_only' END AS status
FROM h FULL OUTER JOIN l ON h.id = l.order_id
"""

_MONEY = "TRY_CAST(json_extract_string(data, '$.{0}') AS DECIMAL(16,2)) AS {0}"
_TIME = "TRY_STRPTIME(json_extract_string(data, '$.{0}'), '%Y-%m-%d %H:%M:%S') AS {0}"
_LONG = "TRY_CAST(json_extract_string(data, '$.{0}') AS BIGINT) AS {0}"

ORDER_WIDE_BUILD_SQL = CHANGES_CTE + f"""
, hdr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) AS rn
    FROM typed WHERE table_name = 'order_info' AND op = 'I') WHERE rn = 1
), h AS (
  SELECT id, {_LONG.format('province_id')}, json_extract_string(data, '$.order_status') AS order_status,
         {_LONG.format('user_id')},
         {_MONEY.format('total_amount')}, {_MONEY.format('activity_reduce_amount')},
         {_MONEY.format('coupon_reduce_amount')}, {_MONEY.format('original_total_amount')},
         {_MONEY.format('feight_fee')}, {_MONEY.format('feight_fee_reduce')},
         {_TIME.format('expire_time')}, {_TIME.format('refundable_time')},
         {_TIME.format('create_time')}, {_TIME.format('operate_time')}
  FROM hdr
), lin AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) AS rn
    FROM typed WHERE table_name = 'order_detail' AND op = 'I') WHERE rn = 1
), l AS (
  SELECT id, {_LONG.format('order_id')}, {_LONG.format('sku_id')}, {_MONEY.format('order_price')},
         {_LONG.format('sku_num')}, json_extract_string(data, '$.sku_name') AS sku_name,
         {_TIME.format('create_time')}, {_MONEY.format('split_total_amount')},
         {_MONEY.format('split_activity_amount')}, {_MONEY.format('split_coupon_amount')}
  FROM lin
), joined AS (
  SELECT l.id AS detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num, l.sku_name,
         l.split_total_amount, l.split_activity_amount, l.split_coupon_amount,
         h.province_id, h.order_status, h.user_id, h.total_amount, h.activity_reduce_amount,
         h.coupon_reduce_amount, h.original_total_amount, h.feight_fee, h.feight_fee_reduce,
         h.expire_time, h.refundable_time, l.create_time, h.operate_time,
         CAST(h.create_time AS DATE) AS create_date, strftime(h.create_time, '%H') AS create_hour
  FROM l JOIN h ON l.order_id = h.id
   AND abs(epoch(l.create_time) - epoch(h.create_time)) <= 86400
)
SELECT j.*, p.name AS province_name, p.area_code AS province_area_code,
       p.iso_3166_2 AS province_3166_2_code, p.iso_code AS province_iso_code,
       {_age('u.birthday', 'j.create_date')} AS user_age, u.gender AS user_gender
FROM joined j
LEFT JOIN base_province p ON p.id = j.province_id
LEFT JOIN users u ON u.id = j.user_id
"""

CDC_ROUTE_SQL = CHANGES_CTE + """
SELECT 'DWD_' || upper(table_name) || '_' || op AS topic, log_partition, log_offset, id,
       CAST(data AS VARCHAR) AS data
FROM typed c WHERE EXISTS (
  SELECT 1 FROM cdc_routes r
  WHERE r.kind = 'fact' AND r.table_name = c.table_name
    AND (r.added_at IS NULL OR r.added_at <= c.arrived_at))
"""

ORDER_ENRICHED_SQL = CHANGES_CTE + f"""
, hdr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) AS rn
    FROM typed WHERE table_name = 'order_info' AND op = 'I') WHERE rn = 1
), h AS (
  SELECT id, {_LONG.format('province_id')}, json_extract_string(data, '$.order_status') AS order_status,
         {_LONG.format('user_id')},
         {_MONEY.format('total_amount')}, {_MONEY.format('activity_reduce_amount')},
         {_MONEY.format('coupon_reduce_amount')}, {_MONEY.format('original_total_amount')},
         {_MONEY.format('feight_fee')}, {_MONEY.format('feight_fee_reduce')},
         {_TIME.format('expire_time')}, {_TIME.format('refundable_time')},
         {_TIME.format('create_time')}, {_TIME.format('operate_time')}
  FROM hdr
)
SELECT h.*, CAST(h.create_time AS DATE) AS create_date, strftime(h.create_time, '%H') AS create_hour,
       p.name AS province_name, p.area_code AS province_area_code,
       p.iso_3166_2 AS province_3166_2_code, p.iso_code AS province_iso_code,
       {_age('u.birthday', 'CAST(h.create_time AS DATE)')} AS user_age, u.gender AS user_gender
FROM h
LEFT JOIN base_province p ON p.id = h.province_id
LEFT JOIN users u ON u.id = h.user_id
"""
