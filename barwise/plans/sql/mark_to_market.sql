WITH log AS (
  SELECT DISTINCT * FROM bus_log
), msgs AS (
  SELECT msg_id, channel, symbol, received_at, payload,
         try_strptime(payload->>'ts', '%Y-%m-%d %H:%M:%S') AS ts
  FROM log
  WHERE symbol IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), fills AS (
  SELECT symbol, received_at, CASE WHEN payload->>'action' = 'BUY' THEN 1.0 ELSE -1.0 END AS side,
         TRY_CAST(payload->>'price' AS DOUBLE) AS entry
  FROM msgs WHERE channel = 'results' AND payload->>'status' = 'executed'
    AND payload->>'action' IN ('BUY', 'SELL') AND TRY_CAST(payload->>'price' AS DOUBLE) IS NOT NULL
), closes AS (
  SELECT DISTINCT symbol, received_at AS close_at FROM msgs WHERE channel = 'results' AND payload->>'status' = 'closed'
), marks AS (
  SELECT msg_id, symbol, ts, received_at, TRY_CAST(payload->>'close' AS DOUBLE) AS close
  FROM msgs WHERE channel = 'market' AND TRY_CAST(payload->>'close' AS DOUBLE) IS NOT NULL
), m AS (
  SELECT mk.*, c.close_at FROM marks mk ASOF LEFT JOIN closes c ON mk.symbol = c.symbol AND mk.received_at > c.close_at
)
SELECT m.symbol, m.ts, count(*)::INTEGER AS open_count, sum(f.side * (m.close - f.entry)) AS floating_pnl
FROM m JOIN fills f ON f.symbol = m.symbol AND f.received_at < m.received_at
  AND (m.close_at IS NULL OR f.received_at >= m.close_at)
GROUP BY m.msg_id, m.symbol, m.ts
