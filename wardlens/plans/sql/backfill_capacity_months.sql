-- uses: capacity_rows
SELECT
    municipio, ano, mes, count(*) AS capacity_rows, count(leitos) AS rows_with_beds,
    sum(leitos)::BIGINT AS leitos, sum(leitos_sus)::BIGINT AS leitos_sus
FROM capacity_rows
GROUP BY ALL
