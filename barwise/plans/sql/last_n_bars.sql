WITH bars AS (
  SELECT symbol, make_timestamp(time * 1000000) AS ts, open, high, low, close, tick_volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, time
                                 ORDER BY polled_at DESC, tick_volume DESC, close DESC, open DESC, high DESC, low DESC, spread DESC, real_volume DESC NULLS LAST) AS rn
    FROM bar_polls
  ) WHERE rn = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS recency FROM bars
)
SELECT symbol, ts, open, high, low, close, tick_volume, recency::INTEGER AS recency FROM r WHERE recency <= 400
