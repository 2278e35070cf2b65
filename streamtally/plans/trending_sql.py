"""Expected-result SQL (DuckDB) for the trending-hashtag jobs."""

STATUS_TAGS_CTE = """
WITH st AS (
    SELECT *, CAST(floor(epoch_ms(received_at) / 2000) AS BIGINT) AS tick,
           CASE WHEN text IS NULL THEN NULL
                WHEN text = '' THEN ['']
                WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(text, ' '), ' ') END AS toks
    FROM status_feed
), tags AS (
    SELECT tick, tag FROM (SELECT tick, unnest(toks) AS tag FROM st) WHERE starts_with(tag, '#')
), bounds AS (SELECT min(tick) AS lo, max(tick) AS hi FROM st)
, per_tick AS (SELECT tick, tag, count(*) AS n FROM tags GROUP BY tick, tag)
, win AS (
    SELECT tick, tag, sum(n) AS n FROM (
        SELECT p.tick + r.k AS tick, p.tag, p.n FROM per_tick p, range(0, 30) r(k)
    ) s, bounds b WHERE s.tick <= b.hi GROUP BY tick, tag
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tick ORDER BY n DESC, tag ASC) AS position FROM win
), ticks AS (SELECT unnest(range(lo, hi + 1)) AS tick FROM bounds)
, totals AS (
    SELECT t.tick, count(w.tag) AS total, coalesce(sum(w.n), 0) AS occurrences
    FROM ticks t LEFT JOIN win w USING (tick) GROUP BY t.tick
)
"""

TRENDING_HASHTAGS_STATUSES_SQL = STATUS_TAGS_CTE + """
SELECT tick, CAST(position AS INTEGER) AS position, tag, n FROM ranked WHERE position <= 10
"""

HASHTAG_RANK_PER_BATCH_SQL = STATUS_TAGS_CTE + "SELECT tick, tag, n, position FROM ranked"

TRENDING_TAG_TOTALS_SQL = STATUS_TAGS_CTE + "SELECT tick, total, occurrences FROM totals"

TRENDING_REPORT_LINES_SQL = STATUS_TAGS_CTE + """
SELECT tick, 0 AS line_no, 'Popular topics in last 60 seconds (' || total || ' total):' AS line FROM totals
UNION ALL
SELECT tick, CAST(position AS INTEGER), tag || ' (' || n || ' tweets)' FROM ranked WHERE position <= 10
"""

TRENDING_HASHTAGS_EVENT_TIME_SQL = """
WITH st AS (
    SELECT created_at,
           CASE WHEN text IS NULL THEN NULL
                WHEN text = '' THEN ['']
                WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(text, ' '), ' ') END AS toks
    FROM status_feed
), tags AS (
    SELECT created_at, tag FROM (SELECT created_at, unnest(toks) AS tag FROM st) WHERE starts_with(tag, '#')
), win AS (
    SELECT (CAST(floor(epoch_ms(created_at) / 10000) AS BIGINT) - r.k) * 10000 AS start_ms, tag
    FROM tags, range(0, 6) r(k)
), counted AS (
    SELECT start_ms, tag, count(*) AS n,
           row_number() OVER (PARTITION BY start_ms ORDER BY count(*) DESC, tag ASC) AS position
    FROM win GROUP BY start_ms, tag
)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
       CAST(position AS INTEGER) AS position, tag, n
FROM counted WHERE position <= 10
"""

TOPIC_TAGS_CTE = """
WITH lines AS (
    SELECT topic, "partition", "offset", CAST(floor(epoch_ms(broker_ts) / 2000) AS BIGINT) AS tick,
           try(decode(value)) AS line
    FROM text_messages
), split AS (
    SELECT *, CASE WHEN line IS NULL THEN NULL
                   WHEN line = '' THEN ['']
                   WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM lines
), occ AS (
    SELECT topic, "partition", "offset", tick,
           CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS tag
    FROM split
), bounds AS (SELECT max(tick) AS hi FROM lines)
"""

HASHTAG_OCCURRENCES_SQL = TOPIC_TAGS_CTE + """
SELECT topic, "partition", "offset", pos, tick, tag FROM occ WHERE starts_with(tag, '#')
"""

TRENDING_HASHTAGS_TOPIC_SQL = TOPIC_TAGS_CTE + """
, per_tick AS (SELECT tick, tag, count(*) AS n FROM occ WHERE starts_with(tag, '#') GROUP BY tick, tag)
, win AS (
    SELECT tick, tag, sum(n) AS n FROM (
        SELECT p.tick + r.k AS tick, p.tag, p.n FROM per_tick p, range(0, 30) r(k)
    ) s, bounds b WHERE s.tick <= b.hi GROUP BY tick, tag
)
SELECT tick, CAST(position AS INTEGER) AS position, tag, n FROM (
    SELECT *, row_number() OVER (PARTITION BY tick ORDER BY n DESC, tag ASC) AS position FROM win
) WHERE position <= 10
"""

HASHTAG_SURGES_SQL = """
WITH st AS (
    SELECT DISTINCT status_id, date_trunc('minute', created_at) AS minute,
           CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END AS toks
    FROM status_feed WHERE text IS NOT NULL
), used AS (
    SELECT tag, minute, count(*) AS c FROM (SELECT minute, unnest(toks) AS tag FROM st) WHERE starts_with(tag, '#') GROUP BY ALL
), everyone AS (SELECT minute, sum(c) AS c FROM used GROUP BY minute)
, total AS (SELECT sum(c) AS total FROM used)
, uses AS (SELECT tag, sum(c) AS n FROM used GROUP BY tag)
, periods AS (
    SELECT a.tag, a.minute AS first, b.minute AS last, n, total,
           (SELECT sum(c) FROM used u WHERE u.tag = a.tag AND u.minute BETWEEN a.minute AND b.minute) AS n_surge,
           (SELECT sum(c) FROM everyone e WHERE e.minute BETWEEN a.minute AND b.minute) AS n_all
    FROM used a JOIN used b ON a.tag = b.tag AND a.minute <= b.minute JOIN uses ON uses.tag = a.tag, total
)
SELECT tag, first AS surge_start, last + INTERVAL 1 MINUTE AS surge_end, CAST(n_surge AS BIGINT) AS n_surge, CAST(n AS BIGINT) AS n,
       (n_surge * total - n * n_all) / CAST(total AS DOUBLE) AS excess
FROM periods QUALIFY row_number() OVER (PARTITION BY tag ORDER BY n_surge * total - n * n_all DESC, last - first, first) = 1
"""
