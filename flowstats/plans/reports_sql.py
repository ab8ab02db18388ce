"""DuckDB statements stating what the report queries return.

Integer means use ``(s - s % n) // n``, which truncates toward zero exactly
whatever rounding the engine's integer division uses.
"""

from flowstats.plans.traffic_sql import _BASE

_MEAN = "((sum(total_bytes) - sum(total_bytes) % count(*)) // count(*))"

DAILY_PROFILE_REPORT = _BASE + f"""
SELECT src AS key,
       string_agg(strftime(day, '%d/%m/%Y') || ',' || total_bytes, ',' ORDER BY day)
         || ', media' || {_MEAN} AS value
FROM daily GROUP BY src
"""

DAILY_PROFILE_REPORT_LEGACY = _BASE + """
, labelled AS (
  SELECT src, strftime(day, '%d/%m/') || year(day + CAST(6 - dayofweek(day) AS INT)) AS label,
         min(day) AS first_day, CAST(sum(total_bytes) AS BIGINT) AS total
  FROM daily GROUP BY src, label
), wrapped AS (
  SELECT src, string_agg(label || ',' || total, ',' ORDER BY first_day) AS series,
         ((CAST(sum(total) AS BIGINT) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS w,
         count(*) AS n
  FROM labelled GROUP BY src
)
SELECT src AS key, series || ', media' || ((w - w % n) // n) AS value FROM wrapped
"""

SOURCE_TOTAL_REPORT = _BASE + """
SELECT src || ':' || max(dst) AS key, CAST(CAST(sum(bytes) AS BIGINT) AS VARCHAR) AS value
FROM edges GROUP BY src
"""

PAIR_TOTAL_REPORT = _BASE + """
SELECT src || ':' || dst AS key, CAST(total_bytes AS VARCHAR) AS value FROM pairs
"""

PAIR_TRAFFIC_REPORT = _BASE + """
SELECT host || ':' || peer AS key, 'sended,' || sent_bytes || ',recv,' || recv_bytes AS value FROM traffic
"""

WEEK_YEAR_COLLISION_DAYS = _BASE + """
SELECT day, label, n_lines FROM (
  SELECT day, strftime(day, '%d/%m/') || year(day + CAST(6 - dayofweek(day) AS INT)) AS label,
         count(*) AS n_lines
  FROM ok GROUP BY day)
QUALIFY count(*) OVER (PARTITION BY label) > 1
"""

LEGACY_REPORT_DIFFERENCES = _BASE + """
, d AS (
  SELECT src AS key,
         string_agg(strftime(day, '%d/%m/%Y') || ',' || total_bytes, ',' ORDER BY day)
           || ', media' || ((sum(total_bytes) - sum(total_bytes) % count(*)) // count(*)) AS value
  FROM daily GROUP BY src
), labelled AS (
  SELECT src, strftime(day, '%d/%m/') || year(day + CAST(6 - dayofweek(day) AS INT)) AS label,
         min(day) AS first_day, CAST(sum(total_bytes) AS BIGINT) AS total
  FROM daily GROUP BY src, label
), wrapped AS (
  SELECT src, string_agg(label || ',' || total, ',' ORDER BY first_day) AS series,
         ((CAST(sum(total) AS BIGINT) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS w,
         count(*) AS n
  FROM labelled GROUP BY src
), l AS (SELECT src AS key, series || ', media' || ((w - w % n) // n) AS value FROM wrapped)
SELECT d.key AS src, d.value AS value_default, l.value AS value_legacy
FROM d JOIN l ON d.key = l.key WHERE d.value <> l.value
"""

_VALID_RECORDS = """
WITH valid AS (
  SELECT * FROM flow_records
  WHERE src IS NOT NULL AND dst IS NOT NULL AND bytes IS NOT NULL AND epoch_s IS NOT NULL
    AND NOT isnan(epoch_s) AND NOT isinf(epoch_s)
    AND trunc(epoch_s) BETWEEN -2208988800 AND 253402214399
  QUALIFY row_number() OVER (PARTITION BY flow_id) = 1
), rec AS (
  SELECT flow_id, sensor, src, dst, bytes, CAST(trunc(epoch_s) AS BIGINT) AS epoch_s,
         CAST(make_timestamp(CAST(trunc(epoch_s) AS BIGINT) * 1000000) AS DATE) AS day
  FROM valid
)
"""

DAILY_PROFILE_REPORT_FROM_RECORDS = _VALID_RECORDS + """
, daily AS (SELECT src, day, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM rec GROUP BY src, day)
SELECT src AS key,
       string_agg(strftime(day, '%d/%m/%Y') || ',' || total_bytes, ',' ORDER BY day)
         || ', media' || ((sum(total_bytes) - sum(total_bytes) % count(*)) // count(*)) AS value
FROM daily GROUP BY src
"""
