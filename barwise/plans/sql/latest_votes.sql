WITH log AS (
  SELECT DISTINCT * FROM bus_log
), msgs AS (
  SELECT msg_id, channel, symbol, received_at, payload,
         try_strptime(payload->>'ts', '%Y-%m-%d %H:%M:%S') AS ts
  FROM log
  WHERE symbol IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), pulses AS (
  SELECT DISTINCT symbol, ts FROM msgs WHERE channel = 'pulse' AND ts IS NOT NULL
), votes_raw AS (
  SELECT symbol, ts, received_at, msg_id, payload->>'expert_id' AS expert_id,
         TRY_CAST(payload->>'vote' AS DOUBLE) AS v
  FROM msgs WHERE channel = 'votes' AND ts IS NOT NULL AND payload->>'expert_id' IS NOT NULL
), votes AS (
  SELECT symbol, expert_id, ts,
         arg_max(coalesce(CASE WHEN v = floor(v) THEN v::INTEGER END, 0), (received_at, msg_id)) AS vote
  FROM votes_raw GROUP BY symbol, expert_id, ts
), grid AS (
  SELECT p.symbol, p.ts, e.expert_id FROM pulses p JOIN (SELECT DISTINCT symbol, expert_id FROM votes) e USING (symbol)
)
SELECT g.symbol, g.ts, g.expert_id, v.vote, v.ts AS vote_ts
FROM grid g ASOF JOIN votes v ON g.symbol = v.symbol AND g.expert_id = v.expert_id AND g.ts >= v.ts
