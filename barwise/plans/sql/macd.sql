WITH bars AS (
  SELECT symbol, make_timestamp(time * 1000000) AS ts, open, high, low, close, tick_volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, time
                                 ORDER BY polled_at DESC, tick_volume DESC, close DESC, open DESC, high DESC, low DESC, spread DESC, real_volume DESC NULLS LAST) AS rn
    FROM bar_polls
  ) WHERE rn = 1
)
SELECT symbol, ts, (list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.8461538461538461, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.8461538461538461, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) - (list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.9259259259259259, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.9259259259259259, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) AS macd FROM bars
