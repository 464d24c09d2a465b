-- uses: dated_bed_rows
WITH months AS (
    SELECT co_unidade, first_day, sum(beds)::BIGINT AS leitos FROM dated_bed_rows GROUP BY ALL
)
SELECT
    b.co_unidade,
    strftime(a.first_day + INTERVAL 1 MONTH, '%Y/%m') AS first_missing,
    strftime(b.first_day - INTERVAL 1 MONTH, '%Y/%m') AS last_missing,
    date_diff('month', a.first_day, b.first_day)::INTEGER - 1 AS months_missing,
    a.leitos AS leitos_before,
    b.leitos AS leitos_after
FROM months b
ASOF JOIN months a ON a.co_unidade = b.co_unidade AND b.first_day > a.first_day
WHERE months_missing > 0
