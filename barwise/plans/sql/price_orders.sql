WITH log AS (
  SELECT DISTINCT * FROM bus_log
), msgs AS (
  SELECT msg_id, channel, symbol, received_at, payload,
         try_strptime(payload->>'ts', '%Y-%m-%d %H:%M:%S') AS ts
  FROM log
  WHERE symbol IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), orders AS (
  SELECT msg_id, symbol, payload->>'action' AS action, received_at AS order_ts
  FROM msgs WHERE channel = 'decisions' AND payload->>'action' IN ('BUY', 'SELL')
), quotes AS (
  SELECT symbol, ts AS quote_ts, max((bid, ask)) AS q FROM (SELECT DISTINCT * FROM ticks) GROUP BY symbol, ts
)
SELECT o.msg_id, o.symbol, o.action, o.order_ts, q.quote_ts,
       CASE WHEN o.action = 'BUY' THEN q.q[2] ELSE q.q[1] END AS price, 0.01 AS volume
FROM orders o ASOF JOIN quotes q ON o.symbol = q.symbol AND o.order_ts >= q.quote_ts
