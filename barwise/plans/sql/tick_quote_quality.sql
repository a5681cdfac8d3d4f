WITH raw AS (SELECT *, ts::DATE AS day FROM ticks),
rows_ AS (SELECT symbol, day, count(*) AS rows FROM raw GROUP BY symbol, day),
d AS (SELECT DISTINCT * FROM raw),
stats AS (
  SELECT symbol, day, count(*) AS n_distinct, count(*) FILTER (WHERE ask < bid) AS crossed, avg(ask - bid) AS mean_spread
  FROM d GROUP BY symbol, day
),
times AS (SELECT DISTINCT symbol, day, ts FROM d),
gaps AS (
  SELECT symbol, day, coalesce(max(epoch_us(ts) - epoch_us(prev)), 0) / 1e6 AS max_gap_s
  FROM (SELECT *, lag(ts) OVER (PARTITION BY symbol, day ORDER BY ts) AS prev FROM times)
  GROUP BY symbol, day
)
SELECT symbol, day, rows, rows - n_distinct AS repeats, crossed, mean_spread, max_gap_s
FROM rows_ JOIN stats USING (symbol, day) JOIN gaps USING (symbol, day)
