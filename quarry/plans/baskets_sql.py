"""Reference SQL (DuckDB dialect) stating what the market-basket jobs return.

Itemsets are counted by ordered self-joins of distinct (basket, item) pairs,
independently of the level-wise miner; rules split each itemset by a bit mask.
"""

from __future__ import annotations


def _itemsets(pairs: str, n: str, min_support: float) -> str:
    """Itemsets of 1 to 3 items from a ``pairs(b, i)`` CTE and an ``n(n)`` CTE."""
    return f"""
{pairs},
{n},
s AS (
  SELECT [a.i] AS items, 1 AS size, count(*) AS freq FROM pairs a GROUP BY a.i
  UNION ALL
  SELECT [a.i, b.i], 2, count(*) FROM pairs a JOIN pairs b ON a.b = b.b AND a.i < b.i
  GROUP BY a.i, b.i
  UNION ALL
  SELECT [a.i, b.i, c.i], 3, count(*) FROM pairs a
  JOIN pairs b ON a.b = b.b AND a.i < b.i JOIN pairs c ON b.b = c.b AND b.i < c.i
  GROUP BY a.i, b.i, c.i
),
its AS (
  SELECT items, CAST(size AS INTEGER) AS size, CAST(freq AS BIGINT) AS freq,
         CAST(freq AS DOUBLE) / n.n AS support
  FROM s, n WHERE CAST(freq AS DOUBLE) / n.n >= {min_support}
)"""


def _rules(min_confidence: float) -> str:
    return f"""
splits AS (
  SELECT items, support, m FROM its, range(1, (1 << size) - 1) t(m) WHERE size >= 2
),
r AS (
  SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequent,
         support FROM splits
)
SELECT r.antecedent, r.consequent, r.support, r.support / x.support AS confidence
FROM r JOIN its x ON x.items = r.antecedent
WHERE r.support / x.support >= {min_confidence}
"""


_BRAND_PAIRS = """WITH pairs AS (
  SELECT DISTINCT l.l_orderkey AS b, p.p_brand AS i
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  WHERE l.l_orderkey IS NOT NULL AND p.p_brand IS NOT NULL
)"""
_BRAND_N = "n AS (SELECT count(DISTINCT l_orderkey) AS n FROM lineitem WHERE l_orderkey IS NOT NULL)"

_TAG_PAIRS = """WITH pairs AS (
  SELECT DISTINCT project_id AS b, tag_name AS i FROM project_tags
  WHERE project_id IS NOT NULL AND tag_name IS NOT NULL
)"""
_TAG_N = "n AS (SELECT count(DISTINCT project_id) AS n FROM project_tags WHERE project_id IS NOT NULL)"

_GENRE_PAIRS = """WITH pairs AS (
  SELECT DISTINCT f.film_id AS b, g.i
  FROM films f, unnest(string_split(f.genres, '|')) AS g(i)
  WHERE f.genres IS NOT NULL
)"""
_GENRE_N = "n AS (SELECT count(*) AS n FROM films WHERE genres IS NOT NULL)"

BRAND_ITEMSETS_SQL = _itemsets(_BRAND_PAIRS, _BRAND_N, 0.003) + "\nSELECT * FROM its"
BRAND_RULES_SQL = _itemsets(_BRAND_PAIRS, _BRAND_N, 0.003) + "," + _rules(0.15)

KEYWORD_ITEMSETS_SQL = _itemsets(_TAG_PAIRS, _TAG_N, 0.05) + "\nSELECT * FROM its"
KEYWORD_RULES_SQL = _itemsets(_TAG_PAIRS, _TAG_N, 0.05) + "," + _rules(0.7)

GENRE_ITEMSETS_SQL = _itemsets(_GENRE_PAIRS, _GENRE_N, 0.05) + "\nSELECT * FROM its"
GENRE_RULES_SQL = _itemsets(_GENRE_PAIRS, _GENRE_N, 0.05) + "," + _rules(0.7)

_TRIPLES = """,
fp AS (SELECT items[1] AS x, items[2] AS y FROM its WHERE size = 2),
cand AS (
  SELECT DISTINCT [a.x, a.y, b.y] AS items FROM fp a
  JOIN fp b ON a.x = b.x AND a.y < b.y
  JOIN fp c ON c.x = a.y AND c.y = b.y
)"""

TAG_TRIPLE_CANDIDATES_SQL = (
    _itemsets(_TAG_PAIRS, _TAG_N, 0.05) + _TRIPLES + "\nSELECT items FROM cand"
)

TAG_SET_SUPPORT_SQL = (
    _itemsets(_TAG_PAIRS, _TAG_N, 0.05)
    + _TRIPLES
    + """,
hits AS (
  SELECT c.items, count(*) AS freq FROM cand c
  JOIN pairs a ON a.i = c.items[1]
  JOIN pairs b ON b.b = a.b AND b.i = c.items[2]
  JOIN pairs d ON d.b = a.b AND d.i = c.items[3]
  GROUP BY c.items
)
SELECT items, CAST(freq AS BIGINT) AS freq, CAST(freq AS DOUBLE) / n.n AS support FROM hits, n
"""
)

# Seeded keyword sets: single tags count every non-null (project, tag) row, repeats
# included; larger sets count projects, as in KEYWORD_ITEMSETS_SQL.
KEYWORD_ITEMSETS_SEEDED_SQL = (
    _itemsets(_TAG_PAIRS, _TAG_N, 0.05)
    + """,
seeds AS (
  SELECT [tag_name] AS items, 1 AS size, count(*) AS freq FROM project_tags
  WHERE project_id IS NOT NULL AND tag_name IS NOT NULL GROUP BY tag_name
)
SELECT items, CAST(size AS INTEGER) AS size, CAST(freq AS BIGINT) AS freq,
       CAST(freq AS DOUBLE) / n.n AS support
FROM seeds, n WHERE CAST(freq AS DOUBLE) / n.n >= 0.05
UNION ALL
SELECT * FROM its WHERE size >= 2
"""
)

# Rules over the seeded keyword sets: a single-tag antecedent's support counts rows.
KEYWORD_RULES_SEEDED_SQL = (
    "WITH seeded AS ("
    + KEYWORD_ITEMSETS_SEEDED_SQL
    + """)
SELECT r.antecedent, r.consequent, r.support, r.support / x.support AS confidence
FROM (
  SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequent,
         support
  FROM seeded, range(1, (1 << size) - 1) t(m) WHERE size >= 2
) r JOIN seeded x ON x.items = r.antecedent
WHERE r.support / x.support >= 0.7
"""
)
