WITH t AS (SELECT DISTINCT * FROM ticks), b AS (
  SELECT 1 AS interval_minutes, *, time_bucket(INTERVAL 1 MINUTE, ts::TIMESTAMP) AS bucket FROM t
  UNION ALL
  SELECT 15 AS interval_minutes, *, time_bucket(INTERVAL 15 MINUTE, ts::TIMESTAMP) AS bucket FROM t
)
SELECT symbol, interval_minutes, bucket AS ts,
       arg_min(bid, (ts, bid)) AS open, max(bid) AS high, min(bid) AS low, arg_max(bid, (ts, bid)) AS close,
       count(*) AS tick_volume, sum(volume) AS volume
FROM b GROUP BY symbol, interval_minutes, bucket
