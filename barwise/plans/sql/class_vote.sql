WITH best AS (
  SELECT symbol, ts, model_version, probs FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY model_version DESC, probs DESC) AS rn
    FROM (SELECT DISTINCT symbol, ts, model_version, probs FROM model_scores)
  ) WHERE rn = 1
), valid AS (
  SELECT symbol, ts, model_version, list_transform(probs, lambda p: p::DOUBLE) AS probs FROM best
  WHERE probs IS NOT NULL AND len(probs) = 3 AND list_count(probs) = 3
), votes AS (
  SELECT symbol, ts, model_version, probs, list_position(probs, list_max(probs)) - 1 AS cls, list_max(probs) AS top
  FROM valid
)
SELECT symbol, ts, 'model' AS expert_id, CASE cls WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END AS vote,
       floor(top * 100 + 0.5) / 100 AS confidence, printf('class %d at %.2f%%', cls, top * 100) AS meta
FROM votes
