"""Expected-result SQL (DuckDB) for the feed jobs."""

TOPIC_MESSAGE_VALUES_SQL = """
SELECT topic, "partition", "offset", broker_ts, CAST(floor(epoch_ms(broker_ts) / 2000) AS BIGINT) AS tick,
       try(decode(value)) AS value
FROM ad_messages WHERE topic IN ('ads.events', 'ads.events.retry')
"""

STATUS_TEXT_SQL = "SELECT status_id, received_at, text FROM status_feed"

MQTT_TOPIC_TEXT_SQL = """
SELECT received_at, qos, try(decode(payload)) AS text
FROM mqtt_messages WHERE topic = 'sensors/0' AND try(decode(payload)) IS NOT NULL
"""

MQTT_WORD_COUNT_SQL = """
WITH m AS (
    SELECT CAST(floor(epoch_ms(received_at) / 2000) AS BIGINT) AS tick, try(decode(payload)) AS line
    FROM mqtt_messages WHERE topic = 'sensors/0'
), t AS (
    SELECT tick, unnest(CASE WHEN line IS NULL THEN NULL
                             WHEN line = '' THEN ['']
                             WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM m
)
SELECT tick, word, count(*) AS n FROM t GROUP BY tick, word
"""

MQTT_SKIPPED_PAYLOADS_SQL = """
SELECT CAST(floor(epoch_ms(received_at) / 2000) AS BIGINT) AS tick, count(*) AS skipped
FROM mqtt_messages WHERE topic = 'sensors/0' AND try(decode(payload)) IS NULL
GROUP BY 1
"""

STATUS_THREADS_SQL = """
WITH RECURSIVE statuses AS (SELECT DISTINCT status_id, user_handle, created_at, reply_to_id FROM status_feed)
, links AS (
    SELECT status_id AS a, reply_to_id AS b FROM statuses WHERE reply_to_id IS NOT NULL
    UNION SELECT reply_to_id, status_id FROM statuses WHERE reply_to_id IS NOT NULL
), reached AS (
    SELECT status_id AS id, status_id AS other FROM statuses
    UNION SELECT id, b FROM reached JOIN links ON a = other
), root AS (SELECT id, min(other) AS thread FROM reached GROUP BY id)
SELECT min(status_id) AS thread_id, count(DISTINCT status_id) AS statuses, count(DISTINCT user_handle) AS authors,
       min(created_at) AS started_at, max(created_at) AS last_at
FROM statuses JOIN root ON id = status_id GROUP BY thread
"""
