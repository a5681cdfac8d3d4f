WITH bars AS (
  SELECT symbol, make_timestamp(time * 1000000) AS ts, open, high, low, close, tick_volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, time
                                 ORDER BY polled_at DESC, tick_volume DESC, close DESC, open DESC, high DESC, low DESC, spread DESC, real_volume DESC NULLS LAST) AS rn
    FROM bar_polls
  ) WHERE rn = 1
), d AS (
  SELECT symbol, ts, coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0.0) AS d FROM bars
), gl AS (
  SELECT symbol, ts, (list_sum(list_transform(list(greatest(d, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.8666666666666667, len(list(greatest(d, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(greatest(d, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.8666666666666667, len(list(greatest(d, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) AS g, (list_sum(list_transform(list(greatest(-d, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.8666666666666667, len(list(greatest(-d, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(greatest(-d, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.8666666666666667, len(list(greatest(-d, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) AS l FROM d
)
SELECT symbol, ts, 100 - 100 / (1 + g / (l + 1e-9)) AS rsi FROM gl
