WITH bars AS (
  SELECT symbol, make_timestamp(time * 1000000) AS ts, open, high, low, close, tick_volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, time
                                 ORDER BY polled_at DESC, tick_volume DESC, close DESC, open DESC, high DESC, low DESC, spread DESC, real_volume DESC NULLS LAST) AS rn
    FROM bar_polls
  ) WHERE rn = 1
), moves AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS pc FROM bars
), tr AS (
  SELECT *, CASE WHEN pc IS NULL THEN high - low
                 ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr
  FROM moves
), a AS (SELECT symbol, ts, close, (list_sum(list_transform(list(tr) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: x * pow(0.8666666666666667, len(list(tr) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i))) / list_sum(list_transform(list(tr) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW), lambda x, i: pow(0.8666666666666667, len(list(tr) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)) - i)))) AS atr FROM tr)
SELECT symbol, ts, atr, atr / close AS atr_rel FROM a
