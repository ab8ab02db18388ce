"""DuckDB statements for the quality, ingest and stored-summary queries."""

from flowstats.plans.reports_sql import _VALID_RECORDS
from flowstats.plans.traffic_sql import _BASE

AUDIT_FLOW_RECORDS = """
WITH per AS (
  SELECT flow_id, count(*) AS copies, any_value(reason) AS reason FROM (
    SELECT flow_id,
           CASE WHEN src IS NULL THEN 'missing_src'
                WHEN dst IS NULL THEN 'missing_dst'
                WHEN bytes IS NULL THEN 'missing_bytes'
                WHEN epoch_s IS NULL OR isnan(epoch_s) OR isinf(epoch_s)
                     OR trunc(epoch_s) < -2208988800 OR trunc(epoch_s) > 253402214399 THEN 'bad_time'
                ELSE 'ok' END AS reason
    FROM flow_records) GROUP BY flow_id
)
SELECT reason, CAST(sum(n) AS BIGINT) AS n_rows FROM (
  SELECT reason, 1 AS n FROM per UNION ALL SELECT 'resent', copies - 1 FROM per)
GROUP BY reason HAVING sum(n) > 0
"""

RECONCILE_TRAFFIC_TOTALS = _BASE + """
, n AS (SELECT count(*) FILTER (WHERE status = 'ok') AS ok_n,
               count(*) FILTER (WHERE status IN ('ok', 'bad_width', 'bad_time')) AS pair_n FROM classified)
SELECT measure, CAST(coalesce(total, 0) AS BIGINT) AS total_bytes, lines FROM (
  SELECT 'by_source_day' AS measure, (SELECT sum(total_bytes) FROM daily) AS total, (SELECT ok_n FROM n) AS lines
  UNION ALL SELECT 'by_day', (SELECT sum(total_bytes) FROM daily), (SELECT ok_n FROM n)
  UNION ALL SELECT 'ok_lines', (SELECT sum(bytes) FROM ok), (SELECT ok_n FROM n)
  UNION ALL SELECT 'by_pair', (SELECT sum(total_bytes) FROM pairs), (SELECT pair_n FROM n)
  UNION ALL SELECT 'by_source', (SELECT sum(total_bytes) FROM pairs), (SELECT pair_n FROM n)
  UNION ALL SELECT 'sent_side', (SELECT sum(sent_bytes) FROM traffic), (SELECT pair_n FROM n)
  UNION ALL SELECT 'recv_side', (SELECT sum(recv_bytes) FROM traffic), (SELECT pair_n FROM n)
  UNION ALL SELECT 'pair_lines', (SELECT sum(bytes) FROM edges), (SELECT pair_n FROM n))
"""

INGEST_FLOW_LOG = _BASE + "SELECT log_file, byte_offset, src, dst, bytes, epoch_s, day FROM ok"

INGEST_FLOW_RECORDS = _VALID_RECORDS + "SELECT flow_id, sensor, src, dst, bytes, epoch_s, day FROM rec"

MERGE_PAIR_TRAFFIC = """
SELECT host, peer, CAST(sum(sent_bytes) AS BIGINT) AS sent_bytes, CAST(sum(recv_bytes) AS BIGINT) AS recv_bytes
FROM (SELECT DISTINCT ON (batch_id, host, peer) * FROM pair_counters)
GROUP BY host, peer
"""

UPSERT_PAIR_COUNTERS = _BASE + """
SELECT host, peer, CAST(sum(sent_bytes) AS BIGINT) AS sent_bytes, CAST(sum(recv_bytes) AS BIGINT) AS recv_bytes
FROM (
  SELECT host, peer, sent_bytes, recv_bytes
  FROM (SELECT DISTINCT ON (batch_id, host, peer) * FROM pair_counters)
  UNION ALL SELECT host, peer, sent_bytes, recv_bytes FROM traffic)
GROUP BY host, peer
"""

PAIR_COUNTER_VIOLATIONS = """
WITH r AS (SELECT DISTINCT batch_id, host, peer, sent_bytes, recv_bytes FROM pair_counters),
j AS (
  SELECT r.*, m.sent_bytes AS ms, m.recv_bytes AS mr,
         coalesce(m.recv_bytes = r.sent_bytes AND m.sent_bytes = r.recv_bytes, false) AS agrees
  FROM r LEFT JOIN r m ON m.batch_id = r.batch_id AND m.host = r.peer AND m.peer = r.host
)
SELECT batch_id, host, peer, sent_bytes, recv_bytes, min(ms) AS mirror_sent, min(mr) AS mirror_recv
FROM j GROUP BY batch_id, host, peer, sent_bytes, recv_bytes HAVING NOT bool_or(agrees)
"""

_PROFILE_ENTRIES = """
entries AS (
  SELECT src, e.day AS day, e.total_bytes AS total_bytes FROM (
    SELECT src, unnest(days) AS e FROM (SELECT DISTINCT ON (batch_id, src) * FROM daily_profiles))
  WHERE e.day IS NOT NULL AND e.total_bytes IS NOT NULL
)
"""

TOP_SOURCES_BY_AVG_MERGED = _BASE + ", " + _PROFILE_ENTRIES + """
, merged AS (
  SELECT src, day, sum(total_bytes) AS total_bytes FROM (
    SELECT src, day, total_bytes FROM entries UNION ALL SELECT src, day, total_bytes FROM daily)
  GROUP BY src, day
)
SELECT src, count(*) AS active_days,
       CAST((sum(total_bytes) - sum(total_bytes) % count(*)) // count(*) AS BIGINT) AS avg_bytes
FROM merged GROUP BY src ORDER BY avg_bytes DESC, src LIMIT 10
"""

DAILY_BYTES_BY_SOURCE_COMBINED = _BASE.replace("done AS (SELECT 1)\n", "") + _VALID_RECORDS.replace(
    "WITH valid AS", "valid AS"
) + """
SELECT src, day, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM (
  SELECT src, day, bytes FROM ok UNION ALL SELECT src, day, bytes FROM rec)
GROUP BY src, day
"""

PAIR_TRAFFIC_FROM_RECORDS = """
WITH usable AS (
  SELECT src, dst, bytes FROM flow_records
  WHERE src IS NOT NULL AND dst IS NOT NULL AND bytes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flow_id) = 1
)
SELECT host, peer, CAST(sum(s) AS BIGINT) AS sent_bytes, CAST(sum(r) AS BIGINT) AS recv_bytes FROM (
  SELECT src AS host, dst AS peer, bytes AS s, 0 AS r FROM usable
  UNION ALL SELECT dst, src, 0, bytes FROM usable)
GROUP BY host, peer
"""

REDELIVERED_LOG_FILES = _BASE + r""", files AS (
  SELECT log_file, CAST(min(landed_at) AS TIMESTAMP) AS landed_at, count(*) AS n_lines,
         md5(string_agg(byte_offset || ':' || coalesce(line, '\0'), chr(10) ORDER BY byte_offset)) AS content
  FROM flow_log GROUP BY log_file
), ranked AS (
  SELECT *, first_value(log_file) OVER w AS first_delivery, first_value(landed_at) OVER w AS first_landed_at
  FROM files WINDOW w AS (PARTITION BY content, n_lines ORDER BY landed_at, log_file)
)
SELECT log_file, landed_at, n_lines,
       (SELECT CAST(coalesce(sum(bytes), 0) AS BIGINT) FROM ok WHERE ok.log_file = ranked.log_file) AS flow_bytes,
       first_delivery, first_landed_at
FROM ranked WHERE log_file <> first_delivery
"""

FEED_QUALITY_BY_SENSOR = _BASE + """
SELECT split_part(log_file, '/', 1) AS sensor,
       CAST(CAST(landed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS landed_day,
       count(DISTINCT log_file) AS files, count(*) AS lines,
       count(*) FILTER (WHERE status = 'ok') AS ok_lines,
       count(*) FILTER (WHERE status IN ('bad_width', 'bad_time')) AS pair_only_lines,
       count(*) FILTER (WHERE status NOT IN ('ok', 'bad_width', 'bad_time')) AS unusable_lines,
       count(*) FILTER (WHERE status = 'ok') / count(*) AS ok_share
FROM classified c JOIN (SELECT log_file AS f, byte_offset AS o, landed_at FROM flow_log) l
  ON l.f = c.log_file AND l.o = c.byte_offset
GROUP BY sensor, landed_day
"""
