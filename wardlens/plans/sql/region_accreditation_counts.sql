-- uses: accreditation_links
WITH holders AS (
    SELECT
        municipio, regiao_nome, lower(codigo) AS co_habilitacao, c.codigo_unidade, atende_sus,
        count(DISTINCT c.codigo_unidade) OVER (PARTITION BY municipio, lower(codigo)) AS in_city
    FROM accreditation_links a
    JOIN month_capacity c ON c.id = a.parent
)
SELECT
    municipio, regiao_nome, co_habilitacao,
    count(DISTINCT codigo_unidade) AS facilities,
    count(DISTINCT codigo_unidade) FILTER (atende_sus) AS sus_facilities,
    facilities / max(in_city) AS municipal_share
FROM holders
GROUP BY 1, 2, 3
