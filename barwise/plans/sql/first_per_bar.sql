SELECT symbol, make_timestamp(time * 1000000) AS ts, polled_at AS seen_at, open, high, low, close, tick_volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, time ORDER BY polled_at, tick_volume, close, open, high, low) AS rn
  FROM bar_polls
) WHERE rn = 1
