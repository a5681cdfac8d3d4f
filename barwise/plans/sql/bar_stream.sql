WITH typed AS (
  SELECT symbol, try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(ema_10) THEN NULL ELSE ema_10 END AS ema_10,
         CASE WHEN isnan(ema_20) THEN NULL ELSE ema_20 END AS ema_20,
         CASE WHEN isnan(ema_40) THEN NULL ELSE ema_40 END AS ema_40,
         CASE WHEN isnan(ema_80) THEN NULL ELSE ema_80 END AS ema_80,
         CASE WHEN isnan(ema_160) THEN NULL ELSE ema_160 END AS ema_160,
         CASE WHEN isnan(ema_320) THEN NULL ELSE ema_320 END AS ema_320,
         CASE WHEN isnan(di_plus) THEN NULL ELSE di_plus END AS di_plus,
         CASE WHEN isnan(di_minus) THEN NULL ELSE di_minus END AS di_minus,
         CASE WHEN isnan(adx) THEN NULL ELSE adx END AS adx,
         CASE WHEN isnan(rsi) THEN NULL ELSE rsi END AS rsi,
         CASE WHEN isnan(macd) THEN NULL ELSE macd END AS macd,
         CASE WHEN isnan(atr_rel) THEN NULL ELSE atr_rel END AS atr_rel,
         CASE WHEN isnan(regime_prob_0) THEN NULL ELSE regime_prob_0 END AS regime_prob_0,
         CASE WHEN isnan(regime_prob_1) THEN NULL ELSE regime_prob_1 END AS regime_prob_1,
         CASE WHEN isnan(regime_prob_2) THEN NULL ELSE regime_prob_2 END AS regime_prob_2,
         CASE WHEN isnan(regime_prob_3) THEN NULL ELSE regime_prob_3 END AS regime_prob_3,
         CASE WHEN isnan(regime_prob_4) THEN NULL ELSE regime_prob_4 END AS regime_prob_4,
         CASE WHEN isnan(regime_prob_5) THEN NULL ELSE regime_prob_5 END AS regime_prob_5,
         CASE WHEN isnan(regime_prob_6) THEN NULL ELSE regime_prob_6 END AS regime_prob_6
  FROM history_rows
), uniq AS (
  SELECT DISTINCT * FROM typed WHERE ts IS NOT NULL
), hist AS (
  SELECT u.* FROM uniq u
  JOIN (SELECT symbol, ts FROM uniq GROUP BY symbol, ts HAVING count(*) = 1) k USING (symbol, ts)
)
SELECT symbol, ts, close, adx, rsi, atr_rel FROM hist
