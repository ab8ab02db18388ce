"""DuckDB statements for the streaming queries.

Once every file has landed, each running aggregate equals its batch query.
The watermarked daily totals are stated directly: files are taken in
``landed_at`` order (ties by name), the watermark for a file is the greatest
ok flow time of all earlier files minus two days, and an ok line is dropped
when its UTC day ended at or before that watermark.
"""

from flowstats.plans import stored_sql, traffic_sql

STREAM_DAILY_BYTES_BY_SOURCE = traffic_sql.DAILY_BYTES_BY_SOURCE
STREAM_PAIR_TRAFFIC = traffic_sql.PAIR_TRAFFIC
STREAM_AUDIT_FLOW_LOG = traffic_sql.AUDIT_FLOW_LOG
STREAM_TOP_SOURCES_PER_DAY = traffic_sql.TOP_SOURCES_PER_DAY
STREAM_INGEST_FLOW_LOG = stored_sql.INGEST_FLOW_LOG
STREAM_INGEST_FLOW_RECORDS = stored_sql.INGEST_FLOW_RECORDS

STREAM_DAILY_BYTES_WITH_WATERMARK = traffic_sql._BASE + """
, files AS (
  SELECT log_file, min(landed_at) AS landed_at FROM flow_log GROUP BY log_file
), file_max AS (
  SELECT f.log_file, f.landed_at, max(o.epoch_s) AS max_epoch
  FROM files f LEFT JOIN ok o ON o.log_file = f.log_file GROUP BY f.log_file, f.landed_at
), marks AS (
  SELECT log_file,
         max(max_epoch) OVER (ORDER BY landed_at, log_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 172800 AS w
  FROM file_max
), kept AS (
  SELECT o.* FROM ok o JOIN marks m ON m.log_file = o.log_file
  WHERE m.w IS NULL OR (o.epoch_s // 86400 + 1) * 86400 > m.w
)
SELECT src, day, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM kept GROUP BY src, day
"""

