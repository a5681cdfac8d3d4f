WITH bars AS (
  SELECT symbol, make_timestamp(time * 1000000) AS ts, open, high, low, close, tick_volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, time
                                 ORDER BY polled_at DESC, tick_volume DESC, close DESC, open DESC, high DESC, low DESC, spread DESC, real_volume DESC NULLS LAST) AS rn
    FROM bar_polls
  ) WHERE rn = 1
)
SELECT symbol, ts, (list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.8181818181818181, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.8181818181818181, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) AS ema_10, (list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.9047619047619048, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.9047619047619048, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) AS ema_20, (list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.9512195121951219, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.9512195121951219, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) AS ema_40, (list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.9753086419753086, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.9753086419753086, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) AS ema_80, (list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.9875776397515528, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.9875776397515528, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) AS ema_160, (list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.9937694704049844, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.9937694704049844, len(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) AS ema_320 FROM bars
