"""DuckDB statements for the graph queries with exact answers."""

from flowstats.plans.traffic_sql import _BASE

_RECURSIVE = _BASE.replace("WITH classified AS", "WITH RECURSIVE classified AS", 1)

HOSTS_WITHIN_HOPS = _RECURSIVE + """
, links AS (SELECT DISTINCT src, dst FROM edges),
walk(host, hops) AS (
  SELECT '172.16.0.1', 0
  UNION
  SELECT l.dst, w.hops + 1 FROM walk w JOIN links l ON l.src = w.host WHERE w.hops < 3
)
SELECT host, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY host
"""

HOST_COMPONENTS = _RECURSIVE + """
, links AS (
  SELECT DISTINCT src AS a, dst AS b FROM edges WHERE src <> dst
  UNION SELECT DISTINCT dst, src FROM edges WHERE src <> dst
), vertices AS (SELECT src AS host FROM edges UNION SELECT dst FROM edges),
reach(host, other) AS (
  SELECT host, host FROM vertices
  UNION
  SELECT r.host, l.b FROM reach r JOIN links l ON l.a = r.other
)
SELECT host, min(other) AS component FROM reach GROUP BY host
"""
