"""Reference SQL (DuckDB dialect) stating what the room and log jobs return."""

from __future__ import annotations

from quarry.plans.chat_sql import CHAT_MESSAGES_SQL

_INT = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"

# Distinct snapshot rows whose payload is JSON with error 0 and an object as data.
ROOM_STATS_SQL = f"""
SELECT room_id,
       DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS day,
       received_at,
       {_INT.format(v="(j->'data'->>'hn')")} AS hot,
       {_INT.format(v="(j->'data'->>'fans_num')")} AS fans
FROM (
  SELECT room_id, received_at, CAST(payload AS JSON) AS j
  FROM (SELECT DISTINCT room_id, received_at, payload FROM room_snapshots)
  WHERE json_valid(payload)
)
WHERE json_type(j, '$.error') IN ('BIGINT', 'UBIGINT') AND CAST(j->>'error' AS BIGINT) = 0
  AND json_type(j, '$.data') = 'OBJECT'
"""

ROOM_TREND_SQL = f"""
WITH stats AS ({ROOM_STATS_SQL})
SELECT room_id, day,
       row_number() OVER (PARTITION BY room_id, day
                          ORDER BY received_at, hot NULLS FIRST, fans NULLS FIRST) - 1 AS sample,
       received_at, hot, fans
FROM stats
"""

ROOM_STATS_FILE_READ_SQL = f"""
WITH stats AS ({ROOM_STATS_SQL})
SELECT room_id, day,
       row_number() OVER (PARTITION BY room_id, day
                          ORDER BY received_at, hot NULLS FIRST, fans NULLS FIRST) - 1 AS seq,
       hot, fans
FROM stats
"""

ROOM_IMAGE_LISTING_SQL = """
WITH j AS (
  SELECT listing_id, CAST(payload AS JSON) AS j FROM room_listings WHERE json_valid(payload)
),
arr AS (
  SELECT listing_id, j->'data' AS data FROM j
  WHERE json_type(j, '$.error') IN ('BIGINT', 'UBIGINT') AND CAST(j->>'error' AS BIGINT) = 0
    AND json_type(j, '$.data') = 'ARRAY'
),
idx AS (
  SELECT listing_id, data, unnest(range(0, CAST(json_array_length(data) AS BIGINT))) AS i FROM arr
),
el AS (
  SELECT listing_id, CAST(i AS INTEGER) AS position, data->(CAST(i AS INTEGER)) AS e FROM idx
)
SELECT listing_id, position, e->>'room_id' AS room_id, e->>'nickname' AS nickname,
       e->>'room_src' AS image_url,
       (e->>'nickname') || '_' || (e->>'room_id') || '.jpg' AS file_name
FROM el
"""

ROOM_DAY_OVERVIEW_SQL = f"""
WITH chat AS ({CHAT_MESSAGES_SQL}),
stats AS ({ROOM_STATS_SQL}),
a AS (SELECT room_id, day, count(*) AS messages, count(DISTINCT user_id) AS viewers
      FROM chat GROUP BY ALL),
s AS (
  SELECT room_id, day, count(*) AS samples, max(hot) AS peak_hot,
         arg_max(fans, (received_at, fans)) FILTER (WHERE fans IS NOT NULL)
       - arg_min(fans, (received_at, fans)) FILTER (WHERE fans IS NOT NULL) AS fans_gain
  FROM stats GROUP BY ALL
)
SELECT coalesce(a.room_id, s.room_id) AS room_id, coalesce(a.day, s.day) AS day,
       a.messages, a.viewers, s.samples, s.peak_hot, s.fans_gain
FROM a FULL JOIN s ON a.room_id = s.room_id AND a.day = s.day
"""

CHAT_LOG_EXPORT_SQL = f"""
WITH chat AS ({CHAT_MESSAGES_SQL})
SELECT room_id, day, seq,
       concat_ws('|', coalesce(user_id, ''), coalesce(nickname, ''), coalesce(CAST(level AS VARCHAR), ''),
                 coalesce(content, ''), coalesce(badge, ''), coalesce(CAST(badge_level AS VARCHAR), ''),
                 coalesce(CAST(color AS VARCHAR), '')) AS line
FROM chat
"""
