"""Reference SQL (DuckDB dialect) stating what the chat jobs return.

Tests run these over the same Parquet tables, registered as views under
their table names, and compare the results with the Spark jobs.
"""

from __future__ import annotations


def _text_field(key: str) -> str:
    pat = f"(^|/){key}@=([^/]*)/"
    return f"CASE WHEN regexp_matches(payload, '{pat}') THEN regexp_extract(payload, '{pat}', 2) END"


def _int_field(key: str) -> str:
    v = _text_field(key)
    return (
        f"coalesce(CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({v} AS INTEGER) END, 0)"
    )


# Messages extracted from chat_payloads: one row per distinct seq with a
# non-empty txt and uid.
CHAT_MESSAGES_SQL = f"""
SELECT DISTINCT ON (seq) room_id, day, seq, received_at, user_id, nickname, level, content,
       badge, badge_level, color
FROM (
  SELECT room_id,
         DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS day,
         seq, received_at,
         {_text_field('uid')} AS user_id,
         {_text_field('nn')} AS nickname,
         {_int_field('level')} AS level,
         {_text_field('txt')} AS content,
         coalesce(nullif({_text_field('bnn')}, ''), 'NONE') AS badge,
         {_int_field('bl')} AS badge_level,
         {_int_field('col')} AS color
  FROM chat_payloads
) m
WHERE length(content) > 0 AND length(user_id) > 0
ORDER BY seq
"""

_PROFILES = """
prof AS (
  SELECT room_id, day, user_id, min(seq) AS first_seq,
         arg_min(nickname, seq) AS nickname, arg_min(level, seq) AS level,
         arg_min(badge, seq) AS badge, arg_min(badge_level, seq) AS badge_level,
         arg_min(color, seq) AS color, count(*) AS messages, count_if(color = 0) AS white
  FROM chat GROUP BY room_id, day, user_id
)"""

_HOLDERS = """
hold AS (
  SELECT room_id, day, badge, user_id, min(seq) AS seq, arg_min(level, seq) AS level,
         arg_min(badge_level, seq) AS badge_level
  FROM chat WHERE badge <> 'NONE' GROUP BY room_id, day, badge, user_id
),
bp AS (
  SELECT room_id, day, badge, count(*) AS wearers, avg(badge_level) AS mean_badge_level,
         avg(level) AS mean_level, count_if(badge_level < level) AS below_level
  FROM hold GROUP BY room_id, day, badge
),
lead AS (
  SELECT * FROM bp
  QUALIFY row_number() OVER (PARTITION BY room_id, day ORDER BY wearers DESC, badge) = 1
),
lh AS (
  SELECT h.* FROM hold h JOIN lead l USING (room_id, day, badge)
)"""

_CHAT = f"chat AS ({CHAT_MESSAGES_SQL})"

CHAT_BACKFILL_SQL = CHAT_MESSAGES_SQL

ROOM_DAY_SCAN_SQL = f"""
WITH {_CHAT}
SELECT seq, user_id, nickname, content FROM chat
WHERE room_id = '520777' AND day = DATE '2026-03-10'
"""

AUDIENCE_REPORT_SQL = f"""
WITH {_CHAT}, {_PROFILES}, {_HOLDERS},
tot AS (
  SELECT room_id, day, CAST(sum(messages) AS BIGINT) AS messages, count(*) AS viewers,
         CAST(sum(white) AS BIGINT) AS white_messages, avg(level) AS mean_level
  FROM prof GROUP BY room_id, day
)
SELECT t.room_id, t.day, t.messages, t.viewers, t.white_messages,
       t.messages - t.white_messages AS colored_messages, t.mean_level,
       l.badge AS top_badge, l.wearers AS top_badge_wearers,
       l.mean_badge_level, l.below_level AS badge_below_level
FROM tot t LEFT JOIN lead l USING (room_id, day)
"""

COLOR_COUNTS_SQL = f"""
WITH {_CHAT}
SELECT room_id, day, color, count(*) AS messages,
       CAST(rank() OVER (PARTITION BY room_id, day ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM chat GROUP BY room_id, day, color
"""

COLOR_SHARES_SQL = f"""
WITH {_CHAT},
c AS (SELECT room_id, day, color, count(*) AS messages FROM chat WHERE color <> 0
      GROUP BY room_id, day, color)
SELECT room_id, day, color,
       CASE color WHEN 1 THEN '橙红色' WHEN 2 THEN '天蓝色' WHEN 3 THEN '青绿色'
                  WHEN 4 THEN '纯橙色' WHEN 5 THEN '纯紫色' WHEN 6 THEN '粉红色' ELSE '空' END AS name,
       messages, 100.0 * messages / sum(messages) OVER (PARTITION BY room_id, day) AS percent
FROM c
"""

VIEWER_PROFILES_SQL = f"""
WITH {_CHAT}, {_PROFILES}
SELECT room_id, day, user_id, first_seq, nickname, level, badge, badge_level, color, messages
FROM prof
"""

TOP_CHATTERS_SQL = f"""
WITH {_CHAT}, {_PROFILES},
r AS (SELECT *, row_number() OVER (PARTITION BY room_id, day ORDER BY messages DESC, user_id) AS rank
      FROM prof)
SELECT room_id, day, CAST(rank AS INTEGER) AS rank, user_id, nickname, messages FROM r WHERE rank <= 5
"""

TOP_BADGES_SQL = f"""
WITH {_CHAT}, {_HOLDERS},
r AS (SELECT *, row_number() OVER (PARTITION BY room_id, day ORDER BY wearers DESC, badge) AS rank
      FROM bp)
SELECT room_id, day, CAST(rank AS INTEGER) AS rank, badge, wearers FROM r WHERE rank <= 5
"""

TOP_BADGE_SHARES_SQL = f"""
WITH {_CHAT}, {_HOLDERS},
r AS (SELECT *, row_number() OVER (PARTITION BY room_id, day ORDER BY wearers DESC, badge) AS rank
      FROM bp),
t AS (SELECT * FROM r WHERE rank <= 5)
SELECT room_id, day, CAST(rank AS INTEGER) AS rank, badge,
       100.0 * wearers / sum(wearers) OVER (PARTITION BY room_id, day) AS percent
FROM t
"""

BADGE_PROFILES_SQL = f"""
WITH {_CHAT}, {_HOLDERS}
SELECT room_id, day, badge, wearers, mean_badge_level, mean_level, below_level FROM bp
"""

TOP_BADGE_HOLDERS_SQL = f"""
WITH {_CHAT}, {_HOLDERS}
SELECT room_id, day, user_id, badge, seq, level, badge_level FROM lh
"""

BADGE_VS_LEVEL_SQL = f"""
WITH {_CHAT}, {_HOLDERS}
SELECT room_id, day, user_id, level, badge_level,
       CAST(CASE WHEN badge_level < level THEN 1 ELSE 0 END AS INTEGER) AS below
FROM lh
"""


def _histogram(source: str, value: str, name: str) -> str:
    return f"""
c AS (SELECT room_id, day, {value} AS v, count(*) AS n FROM {source} GROUP BY ALL),
b AS (SELECT room_id, day, min(v) AS lo, max(v) AS hi FROM c GROUP BY ALL),
g AS (SELECT room_id, day, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS v FROM b)
SELECT g.room_id, g.day, g.v AS {value}, CAST(coalesce(c.n, 0) AS BIGINT) AS {name}
FROM g LEFT JOIN c USING (room_id, day, v)
"""


BADGE_LEVEL_HISTOGRAM_SQL = f"WITH {_CHAT}, {_HOLDERS}, " + _histogram("lh", "badge_level", "holders")

VIEWER_LEVEL_HISTOGRAM_SQL = f"WITH {_CHAT}, {_PROFILES}, " + _histogram("prof", "level", "senders")

VIEWER_LEVEL_HISTOGRAM_LEGACY_SQL = f"""
WITH {_CHAT}, {_PROFILES},
b AS (SELECT room_id, day, min(level) AS lo,
             CASE WHEN max(level) % 2 = 0 THEN max(level) ELSE max(level) - 1 END AS e
      FROM prof GROUP BY ALL),
c AS (SELECT p.room_id, p.day,
             CASE WHEN p.level = b.e THEN b.e - 1 ELSE p.level END AS bin_start, count(*) AS n
      FROM prof p JOIN b USING (room_id, day) WHERE p.level <= b.e GROUP BY ALL),
g AS (SELECT room_id, day, unnest(range(lo, e)) AS bin_start FROM b WHERE e > lo)
SELECT g.room_id, g.day, CAST(g.bin_start AS INTEGER) AS bin_start,
       CAST(coalesce(c.n, 0) AS BIGINT) AS senders
FROM g LEFT JOIN c USING (room_id, day, bin_start)
"""

# Senders per room and day by whether it is their first day in the room.
SENDER_FIRST_SEEN_SQL = f"""
WITH chat AS ({CHAT_MESSAGES_SQL}),
seen AS (SELECT DISTINCT room_id, day, user_id FROM chat),
firsts AS (SELECT room_id, user_id, min(day) AS first_day FROM seen GROUP BY ALL)
SELECT room_id, day, count(*) AS viewers, count_if(day = first_day) AS new_viewers, count_if(day > first_day) AS returning_viewers
FROM seen JOIN firsts USING (room_id, user_id) GROUP BY room_id, day
"""

# Every landed payload per room and day, counted by what became of it.
CAPTURE_AUDIT_SQL = f"""
WITH chat AS ({CHAT_MESSAGES_SQL}),
p AS (
  SELECT room_id, DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS day,
         seq, any_value(payload) AS payload, count(*) AS n
  FROM chat_payloads GROUP BY ALL
),
j AS (
  SELECT room_id, day, n, CASE
    WHEN seq IN (SELECT seq FROM chat) THEN 'message'
    WHEN payload IS NULL OR payload = '' THEN 'empty'
    WHEN right(payload, 1) <> '/' THEN 'cut'
    WHEN {_text_field('type')} = 'chatmsg' THEN 'incomplete' ELSE 'other' END AS v
  FROM p
)
SELECT room_id, day, sum(n)::BIGINT AS payloads, sum(n - 1)::BIGINT AS copies, count_if(v = 'message') AS messages,
       count_if(v = 'empty') AS empty, count_if(v = 'cut') AS cut, count_if(v = 'incomplete') AS incomplete,
       count_if(v = 'other') AS other
FROM j GROUP BY room_id, day
"""
