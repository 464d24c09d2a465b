-- uses: judged_registry, official_names
WITH leftovers AS (
    SELECT
        j.municipio, j.clean_name AS no_bairro,
        count(*) AS row_count, count(DISTINCT co_unidade) AS facilities
    FROM judged_registry j
    ANTI JOIN official_names o ON o.municipio = j.municipio AND o.bairro_nome = j.clean_name
    WHERE j.clean_name IS NOT NULL AND j.municipio IN (SELECT municipio FROM official_names)
    GROUP BY j.municipio, j.clean_name
)
SELECT
    *,
    EXISTS (
        FROM regras_bairro WHERE co_municipio = municipio AND bairro_destino = no_bairro
    ) AS is_rule_target
FROM leftovers
