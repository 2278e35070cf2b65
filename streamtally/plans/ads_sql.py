"""Expected-result SQL (DuckDB) for the ad jobs, over views named after the landed tables.

Each constant states, independently of the Spark code, what one job returns; the
tests run it on DuckDB and compare the rows.
"""

# Valid ad events: one JSON object whose seven fields are strings or numbers,
# with an integer event_time; every message keeps its arrival tick.
AD_EVENTS_CTE = """
WITH msg AS (
    SELECT topic, "partition", "offset", broker_ts, value,
           CAST(floor(epoch_ms(broker_ts) / 2000) AS BIGINT) AS tick,
           try(decode(value)) AS txt
    FROM ad_messages
), obj AS (
    SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj
    FROM msg
), safe AS (
    SELECT *, CASE WHEN is_obj THEN txt ELSE '{}' END AS j FROM obj
), fld AS (
    SELECT *,
      CASE WHEN json_type(j, '$.user_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','HUGEINT')
           THEN json_extract_string(j, '$.user_id') END AS user_id,
      CASE WHEN json_type(j, '$.page_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','HUGEINT')
           THEN json_extract_string(j, '$.page_id') END AS page_id,
      CASE WHEN json_type(j, '$.ad_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','HUGEINT')
           THEN json_extract_string(j, '$.ad_id') END AS ad_id,
      CASE WHEN json_type(j, '$.ad_type') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','HUGEINT')
           THEN json_extract_string(j, '$.ad_type') END AS ad_type,
      CASE WHEN json_type(j, '$.event_type') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','HUGEINT')
           THEN json_extract_string(j, '$.event_type') END AS event_type,
      CASE WHEN json_type(j, '$.event_time') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','HUGEINT')
           THEN json_extract_string(j, '$.event_time') END AS event_time_text,
      CASE WHEN json_type(j, '$.ip_address') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','HUGEINT')
           THEN json_extract_string(j, '$.ip_address') END AS ip_address
    FROM safe
), parsed AS (
    SELECT *,
      CASE WHEN NOT is_obj THEN 'not_object'
           WHEN user_id IS NULL OR page_id IS NULL OR ad_id IS NULL OR ad_type IS NULL
                OR event_type IS NULL OR event_time_text IS NULL OR ip_address IS NULL THEN 'missing_field'
           WHEN NOT regexp_full_match(event_time_text, '-?[0-9]+')
                OR TRY_CAST(event_time_text AS BIGINT) IS NULL THEN 'bad_event_time'
      END AS reason,
      CASE WHEN regexp_full_match(event_time_text, '-?[0-9]+') THEN TRY_CAST(event_time_text AS BIGINT) END
        AS event_time
    FROM fld
), views AS (
    SELECT p.*, p.event_time - p.event_time % 10000 AS window_time,
           coalesce(c.campaign_id, 'UNKNOWN') AS campaign_id
    FROM parsed p LEFT JOIN ad_campaigns c ON p.ad_id = c.ad_id
    WHERE p.reason IS NULL AND p.event_type = 'view'
)
"""

AD_EVENTS_PARSED_SQL = AD_EVENTS_CTE + """
SELECT topic, "partition", "offset", broker_ts, user_id, page_id, ad_id, ad_type, event_type,
       event_time, ip_address
FROM parsed WHERE reason IS NULL
"""

AD_REJECTS_SQL = AD_EVENTS_CTE + """
SELECT topic, "partition", "offset", broker_ts, value, reason FROM parsed WHERE reason IS NOT NULL
"""

AD_VIEW_EVENTS_SQL = AD_EVENTS_CTE + """
SELECT topic, "partition", "offset", ad_id, event_time FROM views
"""

AD_VIEWS_ENRICHED_SQL = AD_EVENTS_CTE + """
SELECT topic, "partition", "offset", ad_id, event_time, campaign_id, window_time FROM views
"""

CAMPAIGN_VIEW_COUNTS_SQL = AD_EVENTS_CTE + """
SELECT campaign_id, window_time, count(*) AS seen_count FROM views GROUP BY campaign_id, window_time
"""

BATCH_WINDOW_COUNTS_SQL = AD_EVENTS_CTE + """
SELECT tick, campaign_id, window_time, count(*) AS n FROM views GROUP BY ALL
"""

CAMPAIGN_EVENT_COUNTS_SQL = AD_EVENTS_CTE + """
SELECT coalesce(c.campaign_id, 'UNKNOWN') AS campaign_id,
       p.event_time - p.event_time % 10000 AS window_time, p.event_type, count(*) AS n
FROM parsed p LEFT JOIN ad_campaigns c ON p.ad_id = c.ad_id
WHERE p.reason IS NULL
GROUP BY ALL
"""

GROUPS_PER_BATCH_SQL = AD_EVENTS_CTE + """
, ticks AS (SELECT unnest(range(min(tick), max(tick) + 1)) AS tick FROM msg)
, g AS (SELECT tick, count(DISTINCT (campaign_id, window_time)) AS groups FROM views GROUP BY tick)
SELECT t.tick, coalesce(g.groups, 0) AS groups FROM ticks t LEFT JOIN g USING (tick)
"""

COUNTER_HISTORY_SQL = AD_EVENTS_CTE + """
, per_tick AS (SELECT tick, campaign_id, window_time, count(*) AS added FROM views GROUP BY ALL)
SELECT tick, campaign_id, window_time, added,
       sum(added) OVER (PARTITION BY campaign_id, window_time ORDER BY tick) AS seen_count
FROM per_tick
"""

WINDOW_LATENCY_SQL = AD_EVENTS_CTE + """
SELECT campaign_id, window_time, max(broker_ts) AS last_arrival,
       epoch_ms(max(broker_ts)) - (window_time + 10000) AS latency_ms
FROM views GROUP BY campaign_id, window_time
"""

LATE_VIEWS_SQL = AD_EVENTS_CTE + """
SELECT campaign_id, window_time, count(*) AS late_count,
       max(epoch_ms(broker_ts) - (window_time + 10000)) AS max_delay_ms
FROM views WHERE epoch_ms(broker_ts) >= window_time + 10000
GROUP BY campaign_id, window_time
"""

LOOKUP_MISSES_SQL = AD_EVENTS_CTE + """
SELECT v.ad_id, count(*) AS views, min(v.broker_ts) AS first_arrival, max(v.broker_ts) AS last_arrival
FROM views v WHERE NOT EXISTS (SELECT 1 FROM ad_campaigns c WHERE c.ad_id = v.ad_id)
GROUP BY v.ad_id
"""

WATERMARKED_VIEWS_SQL = AD_EVENTS_CTE + """
, marks AS (
    SELECT tick, max(mx) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM (SELECT tick, max(event_time) AS mx FROM views GROUP BY tick)
)
SELECT campaign_id, window_time, count(*) AS seen_count
FROM views JOIN marks USING (tick)
WHERE m IS NULL OR window_time + 10000 > m - 60000
GROUP BY campaign_id, window_time
"""

WINDOW_REGISTRY_ORDER_SQL = AD_EVENTS_CTE + """
, first AS (SELECT campaign_id, window_time, min(tick) AS first_tick FROM views GROUP BY ALL)
SELECT campaign_id, window_time, first_tick,
       row_number() OVER (PARTITION BY campaign_id ORDER BY first_tick DESC, window_time DESC) AS position
FROM first
"""

REJECT_SUMMARY_SQL = AD_EVENTS_CTE + """
SELECT topic, reason, count(*) AS messages, min(broker_ts) AS first_arrival, max(broker_ts) AS last_arrival
FROM parsed WHERE reason IS NOT NULL GROUP BY topic, reason
"""

CAMPAIGN_REPORT_SQL = AD_EVENTS_CTE + """
, once AS (
    SELECT DISTINCT user_id, page_id, ad_id, ad_type, event_type, event_time, ip_address FROM parsed
    WHERE reason IS NULL AND event_type IN ('view', 'click', 'purchase')
), named AS (SELECT o.*, coalesce(c.campaign_id, 'UNKNOWN') AS campaign_id FROM once o LEFT JOIN ad_campaigns c USING (ad_id))
SELECT campaign_id, ad_id, count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT user_id) FILTER (event_type = 'view') AS users
FROM named GROUP BY GROUPING SETS ((campaign_id, ad_id), (campaign_id), ()) HAVING count(*) > 0
"""

AUDIENCE_OVERLAP_SQL = AD_EVENTS_CTE + """
, audience AS (SELECT DISTINCT c.campaign_id, v.user_id FROM views v JOIN ad_campaigns c USING (ad_id))
, sizes AS (SELECT campaign_id, count(*) AS users FROM audience GROUP BY campaign_id)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, any_value(x.users) AS users_a, any_value(y.users) AS users_b,
       count(*) AS shared_users
FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
JOIN sizes x ON x.campaign_id = a.campaign_id JOIN sizes y ON y.campaign_id = b.campaign_id
GROUP BY ALL
"""
