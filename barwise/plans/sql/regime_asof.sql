WITH log AS (
  SELECT DISTINCT * FROM bus_log
), msgs AS (
  SELECT msg_id, channel, symbol, received_at, payload,
         try_strptime(payload->>'ts', '%Y-%m-%d %H:%M:%S') AS ts
  FROM log
  WHERE symbol IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), bars AS (
  SELECT DISTINCT symbol, ts FROM msgs WHERE channel = 'market' AND ts IS NOT NULL
), states_raw AS (
  SELECT symbol, ts, received_at, msg_id, TRY_CAST(payload->>'regime_id' AS DOUBLE) AS r
  FROM msgs WHERE channel = 'state' AND ts IS NOT NULL
), states AS (
  SELECT symbol, ts, arg_max(r, (received_at, msg_id)) AS r
  FROM states_raw WHERE r IS NOT NULL AND r = floor(r) GROUP BY symbol, ts
)
SELECT b.symbol, b.ts, coalesce(s.r::INTEGER, 0) AS regime_id, s.ts AS state_ts
FROM bars b ASOF LEFT JOIN states s ON b.symbol = s.symbol AND b.ts > s.ts
