-- All the sizes in each group of which approx_bed_quantiles estimates the quantiles.
-- uses: dated_bed_rows
SELECT competencia, left(co_unidade, 2) AS estado, list(size) AS sizes
FROM (SELECT co_unidade, competencia, sum(beds) AS size FROM dated_bed_rows GROUP BY ALL)
WHERE size > 0
GROUP BY 1, ROLLUP (2)
