"""Expected-result SQL (DuckDB) for the device jobs."""

DEVICE_READINGS_CTE = """
WITH typed AS (
    SELECT file_name, line_no, landed_at, body,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS usable
    FROM device_lines
), safe AS (
    SELECT *, CASE WHEN usable THEN body ELSE '{}' END AS j FROM typed
), fields AS (
    SELECT *,
      CASE WHEN json_type(j, '$.createdAt') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(j, '$.createdAt'),
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
           THEN TRY_CAST(replace(json_extract_string(j, '$.createdAt'), 'T', ' ') AS TIMESTAMP) END
        AS eventTime,
      CASE WHEN json_type(j, '$.deviceId') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(j, '$.deviceId') AS BIGINT) END AS deviceId,
      CASE WHEN json_type(j, '$.signal') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(j, '$.signal') AS BIGINT) END AS signal
    FROM safe
), readings AS (
    SELECT * FROM fields WHERE usable AND eventTime IS NOT NULL
), spread AS (
    SELECT r.*, (CAST(floor(epoch_ms(eventTime) / 10000) AS BIGINT) - k.k) * 10000 AS start_ms
    FROM readings r, range(0, 2) k(k)
)
"""

DEVICE_EVENTS_TYPED_SQL = DEVICE_READINGS_CTE + """
SELECT file_name, line_no, landed_at, eventTime, deviceId, signal FROM fields WHERE usable
"""

DEVICE_REJECTS_SQL = DEVICE_READINGS_CTE + """
SELECT file_name, line_no, landed_at, body FROM fields WHERE NOT usable
"""

DEVICE_ACTIVITY_EVENT_TIME_SQL = DEVICE_READINGS_CTE + """
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 20000) * 1000) AS window_end,
       deviceId, count(*) AS n
FROM spread GROUP BY start_ms, deviceId
"""

DEVICE_ACTIVITY_PROCESSING_TIME_SQL = DEVICE_READINGS_CTE + """
, landed AS (
    SELECT deviceId, (CAST(floor(epoch_ms(landed_at) / 10000) AS BIGINT) - k.k) * 10000 AS start_ms
    FROM fields, range(0, 2) k(k) WHERE usable
)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 20000) * 1000) AS window_end,
       deviceId, count(*) AS n
FROM landed GROUP BY start_ms, deviceId
"""

DEVICE_SIGNAL_WINDOW_STATS_SQL = DEVICE_READINGS_CTE + """
SELECT make_timestamp(start_ms * 1000) AS window_start, deviceId, count(*) AS n, count(signal) AS n_signal,
       min(signal) AS signal_min, max(signal) AS signal_max, avg(signal) AS signal_avg
FROM spread GROUP BY start_ms, deviceId
"""

DEVICE_LATE_UPDATES_SQL = DEVICE_READINGS_CTE + """
SELECT make_timestamp(start_ms * 1000) AS window_start, deviceId, count(*) AS n,
       count(*) FILTER (WHERE epoch_ms(landed_at) >= start_ms + 20000 + 60000) AS n_late,
       max(landed_at) AS last_landed
FROM spread GROUP BY start_ms, deviceId
HAVING count(*) FILTER (WHERE epoch_ms(landed_at) >= start_ms + 20000 + 60000) > 0
"""

DEVICE_ACTIVITY_WATERMARKED_SQL = DEVICE_READINGS_CTE + """
, ticked AS (SELECT *, CAST(floor(epoch_ms(landed_at) / 2000) AS BIGINT) AS tick FROM spread)
, marks AS (
    SELECT tick, max(mx) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM (SELECT CAST(floor(epoch_ms(landed_at) / 2000) AS BIGINT) AS tick, max(eventTime) AS mx
          FROM readings GROUP BY 1)
)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 20000) * 1000) AS window_end,
       deviceId, count(*) AS n
FROM ticked JOIN marks USING (tick)
WHERE m IS NULL OR start_ms + 20000 > epoch_ms(m) - 600000
GROUP BY start_ms, deviceId
"""

DEVICE_CURRENT_STATE_SQL = DEVICE_READINGS_CTE + """
SELECT deviceId, eventTime, signal, landed_at FROM readings WHERE deviceId IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY deviceId ORDER BY eventTime DESC, landed_at DESC, file_name DESC, line_no DESC, signal DESC NULLS LAST) = 1
"""
