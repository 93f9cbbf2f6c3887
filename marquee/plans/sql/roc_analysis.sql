-- ROC of rating / 10 as a score for ROI >= 2 on the test films of the id split.
WITH t AS (
  SELECT CASE WHEN (revenue - budget)::DOUBLE / budget >= 2 THEN 1 ELSE 0 END AS y, coalesce(vote_average, 0) / 10.0 AS s
  FROM movies WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL AND id % 5 = 0),
tot AS (SELECT sum(y) AS P, sum(1 - y) AS N FROM t),
per AS (SELECT s AS threshold, sum(y) AS pos, sum(1 - y) AS neg FROM t GROUP BY s),
cum AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS cp, sum(neg) OVER (ORDER BY threshold DESC) AS cn FROM per),
pts AS (
  SELECT threshold, CASE WHEN P > 0 THEN cp::DOUBLE / P END AS tpr, CASE WHEN N > 0 THEN cn::DOUBLE / N END AS fpr,
         CASE WHEN P > 0 THEN (cp - pos)::DOUBLE / P END AS tpr0, CASE WHEN N > 0 THEN (cn - neg)::DOUBLE / N END AS fpr0
  FROM cum, tot),
auc AS (SELECT sum((fpr - fpr0) * (tpr + tpr0) / 2) AS auc FROM pts),
best AS (SELECT threshold AS best_threshold FROM pts ORDER BY tpr - fpr DESC, threshold DESC LIMIT 1)
SELECT threshold, tpr, fpr, auc, CASE WHEN auc IS NOT NULL THEN best_threshold END AS best_threshold FROM pts, auc, best
