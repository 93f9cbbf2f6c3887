-- Confusion matrix and ratios of rating >= 6.5 predicting ROI >= 2 on the id split.
WITH pop AS (
  SELECT CASE WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
         CASE WHEN (revenue - budget)::DOUBLE / budget >= 2 THEN 1 ELSE 0 END AS y,
         CASE WHEN coalesce(vote_average, 0) >= 6.5 THEN 1 ELSE 0 END AS p
  FROM movies WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
c AS (
  SELECT split, count(*) FILTER (WHERE y = 1 AND p = 1)::BIGINT AS tp, count(*) FILTER (WHERE y = 0 AND p = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0)::BIGINT AS fn, count(*) FILTER (WHERE y = 0 AND p = 0)::BIGINT AS tn
  FROM pop GROUP BY split),
r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT split, tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn)::DOUBLE / (tp + fp + fn + tn) ELSE 0.0 END AS accuracy,
       precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0.0 END AS specificity,
       CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) ELSE 0.0 END AS npv,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + fn)::DOUBLE / (tp + fp + fn + tn) ELSE 0.0 END AS positive_rate
FROM r
