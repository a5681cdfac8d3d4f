WITH bars AS (
  SELECT symbol, make_timestamp(time * 1000000) AS ts, open, high, low, close, tick_volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, time
                                 ORDER BY polled_at DESC, tick_volume DESC, close DESC, open DESC, high DESC, low DESC, spread DESC, real_volume DESC NULLS LAST) AS rn
    FROM bar_polls
  ) WHERE rn = 1
), v AS (
  SELECT symbol, ts, tick_volume,
         avg(tick_volume) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
  FROM bars
)
SELECT symbol, ts, CASE WHEN n >= 20 AND m <> 0 THEN tick_volume / m END AS relative_volume FROM v
