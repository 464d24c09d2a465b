-- uses: current_facilities
SELECT
    municipio, regiao_nome, tipo_prestador,
    count(*) AS facilities, count(*) FILTER (atende_sus) AS sus_facilities
FROM current_facilities
WHERE regiao_nome IS NOT NULL AND tipo_prestador IS NOT NULL
GROUP BY ALL
