WITH bars AS (
  SELECT symbol, make_timestamp(time * 1000000) AS ts, open, high, low, close, tick_volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, time
                                 ORDER BY polled_at DESC, tick_volume DESC, close DESC, open DESC, high DESC, low DESC, spread DESC, real_volume DESC NULLS LAST) AS rn
    FROM bar_polls
  ) WHERE rn = 1
)
SELECT symbol, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, open, high, low, close AS close_price,
       tick_volume::DOUBLE AS tick_volume
FROM bars
