-- uses: neighbourhood_supply
WITH lacking AS (
    SELECT
        *,
        sum(populacao) OVER city AS residents,
        populacao * sum(sus_facilities) OVER city - sus_facilities * residents AS lack
    FROM neighbourhood_supply
    WHERE populacao > 0
    WINDOW city AS (PARTITION BY municipio)
)
SELECT
    municipio,
    (row_number() OVER (PARTITION BY municipio ORDER BY lack DESC, bairro_cod_correios))::INTEGER
        AS priority,
    bairro_cod_correios, bairro_nome, populacao, sus_facilities, lack / residents AS shortfall
FROM lacking
WHERE lack > 0
QUALIFY priority <= 5
