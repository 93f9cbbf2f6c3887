-- Thirty equal-width bins of positive budgets with fullness ranks, mean and median.
WITH v AS (SELECT budget::DOUBLE AS x FROM movies WHERE budget IS NOT NULL AND budget > 0),
s AS (
  SELECT min(x) AS vmin, max(x) AS vmax, avg(x) AS mean, median(x)::DOUBLE AS median,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0 FROM v),
w AS (SELECT *, (hi0 - lo0) / 30 AS w FROM s),
b AS (
  SELECT v.x, floor((v.x - w.lo0) / w.w)::BIGINT AS g, w.lo0, w.w FROM v, w),
fixed AS (
  SELECT least(greatest(CASE WHEN x < lo0 + g * w THEN g - 1 WHEN x >= lo0 + (g + 1) * w THEN g + 1 ELSE g END, 0), 29) AS bin FROM b),
counted AS (SELECT bin, count(*) AS c FROM fixed GROUP BY bin),
grid AS (SELECT i AS bin FROM range(0, 30) r(i))
SELECT grid.bin::INTEGER AS bin, w.lo0 + grid.bin * w.w AS lo, w.lo0 + (grid.bin + 1) * w.w AS hi,
       coalesce(counted.c, 0)::BIGINT AS count,
       row_number() OVER (ORDER BY coalesce(counted.c, 0) DESC, grid.bin)::INTEGER AS fullness_rank, w.mean, w.median
FROM grid LEFT JOIN counted USING (bin), w
