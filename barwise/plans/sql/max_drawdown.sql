WITH log AS (
  SELECT DISTINCT * FROM bus_log
), msgs AS (
  SELECT msg_id, channel, symbol, received_at, payload,
         try_strptime(payload->>'ts', '%Y-%m-%d %H:%M:%S') AS ts
  FROM log
  WHERE symbol IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), closes AS (
  SELECT symbol, received_at, msg_id, TRY_CAST(payload->>'pnl' AS DOUBLE) AS pnl, payload->>'reason' AS reason
  FROM msgs
  WHERE channel = 'results' AND payload->>'status' IS NULL
    AND TRY_CAST(payload->>'pnl' AS DOUBLE) IS NOT NULL AND payload->>'reason' IS NOT NULL
), eq AS (
  SELECT *, sum(pnl) OVER (PARTITION BY symbol ORDER BY received_at, msg_id ROWS UNBOUNDED PRECEDING) AS equity
  FROM closes
), pk AS (
  SELECT *, greatest(max(equity) OVER (PARTITION BY symbol ORDER BY received_at, msg_id ROWS UNBOUNDED PRECEDING), 0.0) AS peak
  FROM eq
)
SELECT symbol, count(*) AS closes, greatest(max(peak - equity), 0.0) AS max_drawdown FROM pk GROUP BY symbol
