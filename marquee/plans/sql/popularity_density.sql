-- Gaussian kernel density of popularity within 0 to 99 with Scott's bandwidth.
WITH v AS (SELECT popularity AS x FROM movies WHERE popularity IS NOT NULL AND popularity BETWEEN 0 AND 99),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd FROM v),
h AS (SELECT n, sd * pow(n, -0.2) AS bw FROM s),
g AS (SELECT i::INTEGER AS i, 0 + i * (99 - 0) / 99.0 AS x FROM range(0, 100) r(i)),
share AS (SELECT (SELECT count(*) FROM v)::DOUBLE / count(popularity) AS share_in_range FROM movies)
SELECT g.i, g.x,
       (SELECT sum(exp(-pow((g.x - v.x) / h.bw, 2) / 2)) FROM v) / (h.n * h.bw * sqrt(2 * pi())) AS density,
       share.share_in_range
FROM g, h, share
