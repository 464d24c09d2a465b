-- uses: neighbourhood_supply
WITH ranked AS (
    SELECT
        *,
        sum(populacao) OVER (city ORDER BY income, bairro_cod_correios) - populacao AS poorer,
        sum(populacao) OVER city AS residents
    FROM neighbourhood_supply
    WHERE populacao > 0 AND income IS NOT NULL
    WINDOW city AS (PARTITION BY municipio)
)
SELECT
    municipio, (1 + 5 * poorer // residents)::INTEGER AS quintile, count(*) AS neighbourhoods,
    sum(populacao)::BIGINT AS populacao, sum(facilities)::BIGINT AS facilities,
    sum(sus_facilities)::BIGINT AS sus_facilities, sum(leitos_sus)::BIGINT AS leitos_sus,
    1e4 * sum(facilities) / sum(populacao) AS facilities_per_10k,
    1e4 * sum(leitos_sus) / sum(populacao) AS leitos_sus_per_10k
FROM ranked
GROUP BY 1, 2
