SELECT symbol, make_timestamp(time * 1000000) AS ts, open, high, low, close, tick_volume, spread, real_volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, time ORDER BY polled_at DESC, tick_volume DESC, close DESC, open DESC, high DESC, low DESC, spread DESC, real_volume DESC NULLS LAST) AS rn
  FROM bar_polls
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND low <= least(open, close) AND high >= greatest(open, close)
) WHERE rn = 1
