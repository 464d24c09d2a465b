-- uses: service_links, region_residents
SELECT
    municipio, regiao_nome, lower(codigo) AS co_servico,
    count(DISTINCT s.codigo_unidade) AS facilities,
    count(DISTINCT s.codigo_unidade) FILTER (s.ambulatorial_sus) AS ambulatorial_sus,
    count(DISTINCT s.codigo_unidade) FILTER (s.ambulatorial) AS ambulatorial,
    count(DISTINCT s.codigo_unidade) FILTER (s.hospitalar_sus) AS hospitalar_sus,
    count(DISTINCT s.codigo_unidade) FILTER (s.hospitalar) AS hospitalar,
    1e4 * facilities / max(residents) AS facilities_per_10k
FROM service_links s
JOIN month_capacity c ON c.id = s.parent
JOIN region_residents USING (municipio, regiao_nome)
GROUP BY 1, 2, 3
