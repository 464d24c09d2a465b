-- uses: dated_bed_rows
WITH months AS (
    SELECT co_unidade, competencia, first_day, sum(sus_beds)::BIGINT AS total
    FROM dated_bed_rows
    GROUP BY ALL
)
SELECT
    n.co_unidade, n.competencia, p.total AS previous_leitos_sus, n.total AS leitos_sus,
    p.total - n.total AS beds_lost
FROM months n
JOIN months p ON p.co_unidade = n.co_unidade AND p.first_day = n.first_day - INTERVAL 1 MONTH
WHERE p.total > 0 AND 5 * n.total <= 4 * p.total
