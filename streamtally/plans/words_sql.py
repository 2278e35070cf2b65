"""Expected-result SQL (DuckDB) for the word-count jobs over the text topic."""

# Tokens of every line: split at single spaces, leading and inner empty tokens
# kept, trailing ones dropped; '' gives one empty token, an all-space line none.
WORD_OCCURRENCES_CTE = """
WITH lines AS (
    SELECT topic, "partition", "offset", broker_ts,
           CAST(floor(epoch_ms(broker_ts) / 2000) AS BIGINT) AS tick,
           try(decode(value)) AS line
    FROM text_messages
), split AS (
    SELECT *, CASE WHEN line IS NULL THEN NULL
                   WHEN line = '' THEN ['']
                   WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM lines
), occ AS (
    SELECT topic, "partition", "offset", broker_ts, tick,
           CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
    FROM split
), per_tick AS (
    SELECT tick, word, count(*) AS n FROM occ GROUP BY tick, word
), bounds AS (
    SELECT min(tick) AS lo, max(tick) AS hi FROM lines
)
"""

LINE_TOKENS_SQL = WORD_OCCURRENCES_CTE + """
SELECT topic, "partition", "offset", pos, tick, word AS token FROM occ
"""

WORD_COUNT_PER_BATCH_SQL = WORD_OCCURRENCES_CTE + "SELECT tick, word, n FROM per_tick"

WORD_COUNT_RUNNING_SQL = WORD_OCCURRENCES_CTE + "SELECT word, count(*) AS n FROM occ GROUP BY word"

WORD_COUNT_TRAILING_60S_SQL = WORD_OCCURRENCES_CTE + """
, spread AS (SELECT p.tick + r.k AS tick, p.word, p.n FROM per_tick p, range(0, 30) r(k))
SELECT s.tick, s.word, sum(s.n) AS n FROM spread s, bounds b WHERE s.tick <= b.hi GROUP BY s.tick, s.word
"""

# Dense grid: every word at every tick from its first occurrence to the last tick.
_WORD_GRID = """
, firsts AS (SELECT word, min(tick) AS first FROM per_tick GROUP BY word)
, grid AS (SELECT f.word, unnest(range(f.first, b.hi + 1)) AS tick FROM firsts f, bounds b)
, dense AS (SELECT g.word, g.tick, coalesce(p.n, 0) AS n FROM grid g LEFT JOIN per_tick p USING (word, tick))
"""

WORD_COUNT_CUMULATIVE_SQL = WORD_OCCURRENCES_CTE + _WORD_GRID + """
SELECT tick, word, sum(n) OVER (PARTITION BY word ORDER BY tick) AS total FROM dense
"""

WORD_COUNT_TRAILING_ZEROS_SQL = WORD_OCCURRENCES_CTE + _WORD_GRID + """
SELECT tick, word,
       sum(n) OVER (PARTITION BY word ORDER BY tick RANGE BETWEEN 299 PRECEDING AND CURRENT ROW) AS n
FROM dense
"""

WORD_STATE_PER_RECORD_SQL = WORD_OCCURRENCES_CTE + """
SELECT topic, "partition", "offset", pos, tick, word,
       row_number() OVER (PARTITION BY word ORDER BY broker_ts, "partition", "offset", pos) AS total
FROM occ
"""

WORD_STATE_SEEDED_SQL = WORD_OCCURRENCES_CTE + """
SELECT o.topic, o."partition", o."offset", o.pos, o.tick, o.word,
       coalesce(s.n, 0)
       + row_number() OVER (PARTITION BY o.word ORDER BY o.broker_ts, o."partition", o."offset", o.pos) AS total
FROM occ o LEFT JOIN initial_counts s ON s.word = o.word
"""

# Runs of activity: a word restarts when it reappears more than 30 ticks after
# the tick that last touched it; a seed touches its word at the first tick.
WORD_COUNT_RECORD_STATE_SQL = WORD_OCCURRENCES_CTE + """
, wt AS (
    SELECT DISTINCT p.word, p.tick, s.n AS seed FROM per_tick p LEFT JOIN initial_counts s ON s.word = p.word
), brk AS (
    SELECT wt.*, coalesce(lag(tick) OVER (PARTITION BY word ORDER BY tick),
                          CASE WHEN seed IS NOT NULL THEN (SELECT lo FROM bounds) END) AS prev
    FROM wt
), sess AS (
    SELECT word, tick, seed,
           sum(CASE WHEN prev IS NOT NULL AND tick - prev > 30 THEN 1 ELSE 0 END)
             OVER (PARTITION BY word ORDER BY tick) AS sess
    FROM brk
)
SELECT o.topic, o."partition", o."offset", o.pos, o.tick, o.word,
       CASE WHEN s.sess = 0 AND s.seed IS NOT NULL THEN s.seed ELSE 0 END
       + row_number() OVER (PARTITION BY o.word, s.sess
                            ORDER BY o.broker_ts, o."partition", o."offset", o.pos) AS total
FROM occ o JOIN sess s USING (word, tick)
"""

WORD_STATE_RESETS_SQL = WORD_OCCURRENCES_CTE + """
, marked AS (
    SELECT word, tick, n, lag(tick) OVER (PARTITION BY word ORDER BY tick) AS prev FROM per_tick
), sess AS (
    SELECT *, sum(CASE WHEN prev IS NOT NULL AND tick - prev > 30 THEN 1 ELSE 0 END)
                OVER (PARTITION BY word ORDER BY tick) AS sess
    FROM marked
), runs AS (
    SELECT word, sess, min(tick) AS start, max(tick) AS stop, sum(n) AS total FROM sess GROUP BY word, sess
)
SELECT word, start AS tick,
       lag(stop) OVER (PARTITION BY word ORDER BY sess) AS previous_tick,
       lag(total) OVER (PARTITION BY word ORDER BY sess) AS lost_total
FROM runs QUALIFY sess > 0
"""

# Lookup lines split at commas with trailing empty fields dropped.
WORD_LABELS_CTE = """
, lk AS (
    SELECT line_no, line,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM lookup_lines
), labels AS (
    SELECT line_no, f[1] AS word, f[2] AS label FROM lk WHERE len(f) >= 2
)
"""

WORD_LABELS_SQL = "WITH x AS (SELECT 1)" + WORD_LABELS_CTE + "SELECT line_no, word, label FROM labels"

ENRICHED_WORD_COUNT_SQL = WORD_OCCURRENCES_CTE + WORD_LABELS_CTE + """
SELECT p.tick, p.word, l.line_no, p.n, l.label FROM per_tick p JOIN labels l ON l.word = p.word
"""

WORD_COUNT_CUSTOM_FOLD_SQL = WORD_OCCURRENCES_CTE + """
SELECT tick, word, sum(n) OVER (PARTITION BY word ORDER BY tick) AS state FROM per_tick
"""

WORD_LABEL_REJECTS_SQL = "WITH x AS (SELECT 1)" + WORD_LABELS_CTE + """
SELECT line_no, line FROM lk WHERE len(f) < 2
"""
