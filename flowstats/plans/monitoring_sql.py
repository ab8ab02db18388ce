"""DuckDB statements for the jobs on bills, corrections, networks and investigations."""

from flowstats.plans.traffic_sql import _BASE

_ONCE = _BASE + r""", contents AS (
  SELECT log_file, min(landed_at) AS landed_at, md5(string_agg(byte_offset || ':' || line, chr(10) ORDER BY byte_offset)) AS content
  FROM flow_log GROUP BY log_file
), once AS (
  SELECT log_file, landed_at FROM contents QUALIFY row_number() OVER (PARTITION BY content ORDER BY landed_at, log_file) = 1
)
"""

MONTHLY_BURST_BILL_BY_SOURCE = _ONCE + """, busy AS (
  SELECT src, CAST(date_trunc('month', any_value(day)) AS DATE) AS month, CAST(floor(epoch_s / 300) AS BIGINT) AS slot, sum(bytes) AS b
  FROM ok SEMI JOIN once USING (log_file) GROUP BY src, slot
), months AS (
  SELECT src, month, sum(b) AS total, CAST(date_diff('day', month, month + INTERVAL 1 MONTH) * 288 AS BIGINT) AS n FROM busy GROUP BY src, month
), slots AS (
  SELECT src, month, n, total, CAST(epoch(month) / 300 AS BIGINT) + unnest(range(n)) AS slot FROM months
)
SELECT src, month, CAST(any_value(total) AS BIGINT) AS total_bytes,
       CAST(list_sort(list(coalesce(b, 0)), 'DESC')[any_value(n) // 20 + 1] AS BIGINT) AS billed_slot_bytes
FROM slots LEFT JOIN busy USING (src, month, slot) GROUP BY src, month
"""

DAILY_REPORT_CORRECTIONS = _ONCE + """
SELECT src, day, CAST(sum(bytes) FILTER (WHERE epoch_us(landed_at) <= (epoch(day) + 3 * 86400) * 1000000) AS BIGINT) AS published_bytes,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ok JOIN once USING (log_file) GROUP BY src, day
HAVING published_bytes IS DISTINCT FROM total_bytes
"""

CONTACT_REGULARITY_BY_PAIR = _BASE + """, gaps AS (
  SELECT src, dst, epoch_s - lag(epoch_s) OVER (PARTITION BY src, dst ORDER BY epoch_s) AS gap
  FROM (SELECT DISTINCT src, dst, epoch_s FROM ok)
), medians AS (
  SELECT src, dst, list_sort(list(gap))[(count(*) + 1) // 2] AS median_gap FROM gaps WHERE gap IS NOT NULL GROUP BY src, dst
)
SELECT src, dst, count(*) AS gaps, median_gap, list_sort(list(abs(gap - median_gap)))[(count(*) + 1) // 2] AS spread
FROM gaps JOIN medians USING (src, dst) WHERE gap IS NOT NULL GROUP BY src, dst, median_gap HAVING count(*) >= 10
"""

HOST_CONVERSATIONS = _BASE + """, lines AS (
  SELECT least(src, dst) AS host_a, greatest(src, dst) AS host_b, src, dst, bytes, epoch_s FROM ok
), marked AS (
  SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER w <= 1800 THEN 0 ELSE 1 END AS opens FROM lines
  WINDOW w AS (PARTITION BY host_a, host_b ORDER BY epoch_s)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY host_a, host_b ORDER BY epoch_s ROWS UNBOUNDED PRECEDING) AS n
  FROM (SELECT *, row_number() OVER () AS r FROM marked)
)
SELECT host_a, host_b, min(epoch_s) AS started, max(epoch_s) AS ended, count(*) AS flows,
       CAST(coalesce(sum(bytes) FILTER (WHERE src = host_a), 0) AS BIGINT) AS a_to_b_bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE src = host_b), 0) AS BIGINT) AS b_to_a_bytes
FROM numbered GROUP BY host_a, host_b, n
"""

PEAK_HOURLY_PEERS_BY_SOURCE = _BASE + """, contacts AS (SELECT DISTINCT src, dst, epoch_s FROM ok),
starts AS (SELECT DISTINCT src, epoch_s FROM ok),
windows AS (
  SELECT s.src, s.epoch_s, count(DISTINCT c.dst) AS peers
  FROM starts s JOIN contacts c ON c.src = s.src AND c.epoch_s BETWEEN s.epoch_s AND s.epoch_s + 3599 GROUP BY s.src, s.epoch_s
)
SELECT src, peers AS peak_peers, epoch_s AS window_start FROM windows
QUALIFY row_number() OVER (PARTITION BY src ORDER BY peers DESC, epoch_s) = 1
"""

SERVICE_INVENTORY = """
WITH once AS (SELECT DISTINCT ON (flow_id) * FROM flow_records),
ends AS (
  SELECT *, src_port < dst_port AS sends FROM once
  WHERE src IS NOT NULL AND dst IS NOT NULL AND bytes IS NOT NULL AND src_port IS NOT NULL AND dst_port IS NOT NULL
)
SELECT CASE WHEN sends THEN src ELSE dst END AS server, proto, least(src_port, dst_port) AS port,
       count(DISTINCT CASE WHEN sends THEN dst ELSE src END) AS clients, count(*) AS flows,
       CAST(coalesce(sum(bytes) FILTER (WHERE sends), 0) AS BIGINT) AS sent_bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE NOT sends), 0) AS BIGINT) AS recv_bytes,
       min(received_at)::TIMESTAMP AS first_received, max(received_at)::TIMESTAMP AS last_received
FROM ends GROUP BY ALL
"""

_DETAILS = _ONCE + r""", split AS (
  SELECT log_file, byte_offset, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM flow_log
), details AS (
  SELECT s.log_file, s.byte_offset, f[1] AS src, f[2] AS dst,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS protocol,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS src_port,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS dst_port,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS packets,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS bytes,
         CASE WHEN regexp_full_match(f[8], '[.UAPRSF]{6}')
              THEN list_sum(list_transform(range(6), lambda i: CASE WHEN contains(f[8], 'FSRPAU'[i + 1]) THEN 1 << i ELSE 0 END))
              WHEN regexp_full_match(f[8], '[0-9]{1,3}') AND TRY_CAST(f[8] AS INT) <= 255 THEN TRY_CAST(f[8] AS INT) END AS flags,
         CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trunc(TRY_CAST(f[9] AS DOUBLE)) AS BIGINT) END AS epoch_s,
         CASE WHEN regexp_full_match(f[10], '[0-9]{1,12}(\.[0-9]*)?')
              THEN CAST(TRY_CAST(f[10] AS DECIMAL(18, 3)) * 1000 AS BIGINT) END AS duration_ms,
         CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS BIGINT) END AS tos,
         CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END AS interface
  FROM split s WHERE len(f) = 12 AND f[1] <> '' AND f[2] <> ''
), valid AS (
  SELECT * FROM details WHERE bytes IS NOT NULL AND epoch_s BETWEEN -2208988800 AND 253402214399
)
"""

FLOW_DETAILS = _DETAILS + "SELECT * FROM valid"

LINK_LOAD_BY_MINUTE = _DETAILS + """, timed AS (
  SELECT split_part(log_file, '/', 1) AS sensor, interface, bytes, epoch_s * 1000 AS started,
         CASE WHEN duration_ms BETWEEN 1 AND 86400000 THEN duration_ms ELSE 1 END AS lasts
  FROM valid SEMI JOIN once USING (log_file)
), minutes AS (
  SELECT *, CAST(floor(started / 60000) AS BIGINT) AS first, CAST(floor((started + lasts - 1) / 60000) AS BIGINT) AS last FROM timed
), shares AS (
  SELECT *, unnest(range(first, last + 1)) AS minute,
         CAST(trunc(bytes::HUGEINT * ((first + 1) * 60000 - started) // lasts) AS BIGINT) AS at_first,
         CAST(trunc(bytes::HUGEINT * 60000 // lasts) AS BIGINT) AS filling
  FROM minutes
)
SELECT sensor, interface, minute * 60 AS slot_start,
       CAST(sum(CASE WHEN first = last THEN bytes WHEN minute = first THEN at_first WHEN minute < last THEN filling
                     ELSE bytes - at_first - (last - first - 1) * filling END) AS BIGINT) AS carried
FROM shares GROUP BY sensor, interface, minute HAVING carried <> 0
"""

UNANSWERED_CONNECTIONS_BY_SOURCE = _DETAILS + """, asked AS (
  SELECT src, dst, dst_port, (flags & 16) = 0 AS unanswered FROM valid SEMI JOIN once USING (log_file) WHERE protocol = 6 AND (flags & 2) <> 0
)
SELECT src, count(*) AS attempts, count(*) FILTER (WHERE unanswered) AS unanswered, count(DISTINCT dst) FILTER (WHERE unanswered) AS hosts,
       count(DISTINCT (dst, dst_port)) FILTER (WHERE unanswered) AS services
FROM asked GROUP BY src HAVING count(*) FILTER (WHERE unanswered) > 0
"""
