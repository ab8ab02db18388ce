"""DuckDB statements stating what the log queries return.

Each constant is a complete query over views named after the tables
(``flow_log``, ``flow_records``, ``daily_profiles``, ``pair_counters``).  They
restate the rules independently of the Spark code, in another engine, and the
tests compare every Spark query with its statement here.
"""

# Lines classified by the validity rules, with their typed fields.
CLASSIFIED_LINES = r"""
WITH tok AS (
  SELECT log_file, byte_offset, line,
         list_filter(string_split(regexp_replace(coalesce(line, ''), '\r$', ''), ','), lambda x: x <> '') AS t
  FROM flow_log
), fields AS (
  SELECT log_file, byte_offset, line, len(t) AS n, t[1] AS src, t[2] AS dst,
         CASE WHEN regexp_full_match(t[7], '[+-]?[0-9]+') THEN TRY_CAST(t[7] AS BIGINT) END AS b,
         CASE WHEN len(t) = 12 THEN t[9] ELSE t[8] END AS tt
  FROM tok
), timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(tt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trunc(TRY_CAST(tt AS DOUBLE)) AS BIGINT) END AS e
  FROM fields
)
SELECT log_file, byte_offset, line, src, dst, b AS bytes,
       CASE WHEN line IS NULL OR n = 0 THEN 'empty'
            WHEN n < 8 THEN 'too_short'
            WHEN b IS NULL THEN 'bad_bytes'
            WHEN n NOT IN (11, 12) THEN 'bad_width'
            WHEN e IS NULL OR e < -2208988800 OR e > 253402214399 THEN 'bad_time'
            ELSE 'ok' END AS status,
       e AS epoch_s
FROM timed
"""

_WITH = f"WITH classified AS ({CLASSIFIED_LINES}),\n"
_OK = "ok AS (SELECT *, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM classified WHERE status = 'ok'),\n"
_EDGES = "edges AS (SELECT * FROM classified WHERE status IN ('ok', 'bad_width', 'bad_time')),\n"
_DAILY = "daily AS (SELECT src, day, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM ok GROUP BY src, day),\n"
_PAIRS = "pairs AS (SELECT src, dst, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM edges GROUP BY src, dst),\n"
_TRAFFIC = """traffic AS (
  SELECT host, peer, CAST(sum(s) AS BIGINT) AS sent_bytes, CAST(sum(r) AS BIGINT) AS recv_bytes FROM (
    SELECT src AS host, dst AS peer, bytes AS s, 0 AS r FROM edges
    UNION ALL SELECT dst, src, 0, bytes FROM edges) GROUP BY host, peer),
"""
_BASE = _WITH + _OK + _EDGES + _DAILY + _PAIRS + _TRAFFIC + "done AS (SELECT 1)\n"

PARSE_TIMED_FLOWS = _BASE + "SELECT log_file, byte_offset, src, dst, bytes, epoch_s FROM ok"

PARSE_PAIR_FLOWS = _BASE + "SELECT log_file, byte_offset, src, dst, bytes FROM edges"

AUDIT_FLOW_LOG = _BASE + "SELECT status, count(*) AS n_lines FROM classified GROUP BY status"

QUARANTINE_MALFORMED_LINES = _BASE + (
    "SELECT log_file, byte_offset, line, status FROM classified WHERE status <> 'ok'"
)

FLOW_DAYS_IN_ZONE = _BASE + (
    "SELECT log_file, byte_offset, epoch_s, "
    "CAST(timezone('America/Sao_Paulo', make_timestamp(epoch_s * 1000000)::TIMESTAMP AT TIME ZONE 'UTC') AS DATE) AS day "
    "FROM ok"
)

MIRROR_FLOWS = _BASE + """
SELECT log_file, byte_offset, 'sent' AS direction, src AS host, dst AS peer, bytes FROM edges
UNION ALL
SELECT log_file, byte_offset, 'recv' AS direction, dst AS host, src AS peer, bytes FROM edges
"""

DAILY_BYTES_BY_SOURCE = _BASE + "SELECT src, day, total_bytes FROM daily"

AVG_DAILY_BYTES_BY_SOURCE = _BASE + """
SELECT src, count(*) AS active_days,
       CAST(trunc(sum(total_bytes)::HUGEINT / count(*)) AS BIGINT) AS avg_bytes
FROM daily GROUP BY src
"""

TOTAL_BYTES_BY_DAY = _BASE + "SELECT day, CAST(sum(total_bytes) AS BIGINT) AS total_bytes FROM daily GROUP BY day"

TAGGED_SOURCE_SUMMARY = _BASE + """
SELECT 'Total' AS tag, src, day, total_bytes AS bytes FROM daily
UNION ALL
SELECT 'AVG', src, NULL::DATE, CAST(trunc(sum(total_bytes)::HUGEINT / count(*)) AS BIGINT) FROM daily GROUP BY src
"""

SOURCE_DAILY_CHANGE = _BASE + """
SELECT src, day, total_bytes,
       lag(day) OVER w AS prev_day, lag(total_bytes) OVER w AS prev_total,
       total_bytes - lag(total_bytes) OVER w AS change
FROM daily WINDOW w AS (PARTITION BY src ORDER BY day)
"""

CUMULATIVE_BYTES_BY_SOURCE = _BASE + """
SELECT src, day, total_bytes,
       CAST(sum(total_bytes) OVER (PARTITION BY src ORDER BY day) AS BIGINT) AS cumulative_bytes
FROM daily
"""

ROLLING_WEEK_BYTES_BY_SOURCE = _BASE + """
SELECT a.src, a.day, a.total_bytes,
       CAST(sum(b.total_bytes) AS BIGINT) AS week_bytes, count(*) AS week_days
FROM daily a JOIN daily b ON a.src = b.src AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.src, a.day, a.total_bytes
"""

TOP_SOURCES_PER_DAY = _BASE + """
SELECT day, rank, src, total_bytes FROM (
  SELECT day, src, total_bytes,
         CAST(row_number() OVER (PARTITION BY day ORDER BY total_bytes DESC, src) AS BIGINT) AS rank
  FROM daily) WHERE rank <= 10
"""

TOP_SOURCES_PER_DAY_WITH_SHARE = _BASE + """
SELECT day, rank, src, total_bytes,
       CASE WHEN day_total <> 0 THEN total_bytes / day_total END::DOUBLE AS share FROM (
  SELECT day, src, total_bytes, sum(total_bytes) OVER (PARTITION BY day) AS day_total,
         CAST(row_number() OVER (PARTITION BY day ORDER BY total_bytes DESC, src) AS BIGINT) AS rank
  FROM daily) WHERE rank <= 10
"""

TOP_SOURCES_BY_AVG = _BASE + """
SELECT src, active_days, avg_bytes FROM (
  SELECT src, count(*) AS active_days,
         CAST(trunc(sum(total_bytes)::HUGEINT / count(*)) AS BIGINT) AS avg_bytes
  FROM daily GROUP BY src)
ORDER BY avg_bytes DESC, src LIMIT 10
"""

BYTES_BY_PAIR = _BASE + "SELECT src, dst, total_bytes FROM pairs"

TOTAL_BYTES_BY_SOURCE = _BASE + """
SELECT src, max(dst) AS sample_dst, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM edges GROUP BY src
"""

PAIR_TRAFFIC = _BASE + "SELECT host, peer, sent_bytes, recv_bytes FROM traffic"

HOST_TRAFFIC_TOTALS = _BASE + """
SELECT host, CAST(sum(sent_bytes) AS BIGINT) AS sent_bytes, CAST(sum(recv_bytes) AS BIGINT) AS recv_bytes,
       count(*) AS peers
FROM traffic GROUP BY host
"""

BIDIRECTIONAL_PAIRS = _BASE + """
SELECT f.src AS host_a, f.dst AS host_b, f.total_bytes AS bytes_a_to_b, b.total_bytes AS bytes_b_to_a
FROM pairs f JOIN pairs b ON f.src = b.dst AND f.dst = b.src
WHERE f.src < f.dst
"""

TOP_PAIRS_BY_BYTES = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, src, dst) AS BIGINT) AS rank, src, dst, total_bytes
FROM pairs ORDER BY total_bytes DESC, src, dst LIMIT 10
"""

TOP_PEERS_PER_HOST = _BASE + """
SELECT host, rank, peer, sent_bytes, recv_bytes FROM (
  SELECT host, peer, sent_bytes, recv_bytes,
         CAST(row_number() OVER (PARTITION BY host ORDER BY sent_bytes + recv_bytes DESC, peer) AS BIGINT) AS rank
  FROM traffic) WHERE rank <= 3
"""

HOST_DAILY_TRAFFIC = _BASE + """
SELECT host, day, CAST(sum(s) AS BIGINT) AS sent_bytes, CAST(sum(r) AS BIGINT) AS recv_bytes FROM (
  SELECT src AS host, day, bytes AS s, 0 AS r FROM ok
  UNION ALL SELECT dst, day, 0, bytes FROM ok) GROUP BY host, day
"""

DAILY_BYTES_BY_PAIR = _BASE + """
SELECT src, dst, day, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM ok GROUP BY src, dst, day
"""

SOURCE_DAILY_TREND = _BASE + """
SELECT src, count(*) AS active_days,
       regr_slope(total_bytes::DOUBLE, (day - DATE '1970-01-01')::DOUBLE) AS slope
FROM daily GROUP BY src HAVING count(*) >= 2
"""

FIRST_SEEN_SOURCES = _BASE + """
SELECT src, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days,
       CAST(sum(total_bytes) AS BIGINT) AS total_bytes
FROM daily GROUP BY src
"""
