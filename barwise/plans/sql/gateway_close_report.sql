WITH a AS (
  SELECT DISTINCT a.* FROM close_attempts a JOIN close_requests r USING (request_id)
), t AS (
  SELECT request_id, ticket, arg_min(profit, attempt) FILTER (WHERE retcode = 10009) AS profit,
         bool_or(retcode = 10009) AS done
  FROM a GROUP BY request_id, ticket
), q AS (
  SELECT request_id, count(*) AS positions, count(*) FILTER (WHERE done) AS closed,
         sum(profit) FILTER (WHERE done) AS profit
  FROM t GROUP BY request_id
)
SELECT r.request_id, r.symbol, r.requested_at, r.reason,
       coalesce(q.positions, 0) AS positions, coalesce(q.closed, 0) AS closed,
       CASE WHEN coalesce(q.positions, 0) = 0 OR q.closed > 0 THEN 'closed' ELSE 'error_close' END AS status,
       CASE WHEN coalesce(q.positions, 0) = 0 THEN 0.0
            WHEN q.closed > 0 THEN floor(q.profit * 100 + 0.5) / 100 END AS pnl
FROM close_requests r LEFT JOIN q USING (request_id)
