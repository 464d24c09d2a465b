-- uses: dated_bed_rows
WITH months AS (
    SELECT
        municipio, competencia, first_day, count(DISTINCT co_unidade) AS facilities,
        sum(beds)::BIGINT AS leitos, sum(sus_beds)::BIGINT AS leitos_sus
    FROM dated_bed_rows
    GROUP BY ALL
)
SELECT
    n.* EXCLUDE (first_day),
    n.leitos_sus / nullif(n.leitos, 0) AS sus_share,
    n.leitos - m.leitos AS change_month,
    n.leitos - y.leitos AS change_year
FROM months n
LEFT JOIN months m ON m.municipio = n.municipio AND m.first_day = n.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.municipio = n.municipio AND y.first_day = n.first_day - INTERVAL 1 YEAR
