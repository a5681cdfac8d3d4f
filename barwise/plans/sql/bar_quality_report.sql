WITH raw AS (
  SELECT *, make_timestamp(time * 1000000)::DATE AS day FROM bar_polls
), rows_ AS (
  SELECT symbol, day, count(*) AS rows FROM raw GROUP BY symbol, day
), d AS (
  SELECT DISTINCT * FROM raw
), per_bar AS (
  SELECT symbol, day, time, count(*) AS n_distinct, max(polled_at) AS latest,
         count(*) FILTER (WHERE polled_at < latest_at) AS forming
  FROM (SELECT *, max(polled_at) OVER (PARTITION BY symbol, time) AS latest_at FROM d)
  GROUP BY symbol, day, time
), per_day AS (
  SELECT symbol, day, sum(n_distinct) AS n_distinct, count(*) AS bars, sum(forming) AS forming,
         count(*) FILTER (WHERE latest > make_timestamp((time + 60 + 120) * 1000000)::TIMESTAMPTZ) AS late,
         min(time) AS first_t, max(time) AS last_t
  FROM per_bar GROUP BY symbol, day
)
SELECT symbol, day, rows, rows - n_distinct AS repeats, bars, forming::BIGINT AS forming, late,
       greatest((last_t - first_t) // 60 + 1 - bars, 0) AS gaps
FROM rows_ JOIN per_day USING (symbol, day)
