-- uses: neighbourhood_supply
WITH levels AS (
    SELECT
        CASE grouping(municipio, regiao_nome, bairro_cod_correios)
            WHEN 0 THEN 'bairro' WHEN 1 THEN 'regiao' WHEN 3 THEN 'municipio' ELSE 'total'
        END AS geo_level,
        municipio, regiao_nome, bairro_cod_correios,
        coalesce(sum(populacao), 0)::BIGINT AS populacao,
        coalesce(sum(facilities), 0)::BIGINT AS facilities,
        coalesce(sum(leitos), 0)::BIGINT AS leitos,
        coalesce(sum(leitos_sus), 0)::BIGINT AS leitos_sus
    FROM neighbourhood_supply
    GROUP BY ROLLUP (municipio, regiao_nome, bairro_cod_correios)
)
SELECT
    *,
    if(populacao > 0, 1e4 * facilities / populacao, NULL) AS facilities_per_10k,
    if(populacao > 0, 1e4 * leitos / populacao, NULL) AS leitos_per_10k,
    if(populacao > 0, 1e4 * leitos_sus / populacao, NULL) AS leitos_sus_per_10k
FROM levels
