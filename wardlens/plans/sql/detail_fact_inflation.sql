-- uses: service_links, accreditation_links
SELECT
    'fact_estabelecimentos_servicos' AS table_name, left(codigo_unidade, 6) AS municipio,
    count(*) AS fact_rows, count(DISTINCT link) AS distinct_rows
FROM service_links link
GROUP BY 2
UNION ALL
SELECT 'fact_estabelecimentos_habilitacoes', left(codigo_unidade, 6), count(*), count(DISTINCT link)
FROM accreditation_links link
GROUP BY 2
