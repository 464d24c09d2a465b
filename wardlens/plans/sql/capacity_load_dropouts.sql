-- uses: judged_registry, load_dim_facilities, load_dim_localities
WITH outcomes AS (
    SELECT
        municipio,
        co_unidade,
        CASE
            WHEN co_unidade IS NULL THEN 'null_code'
            WHEN deleted THEN 'deleted'
            WHEN co_unidade NOT IN (SELECT codigo_unidade FROM load_dim_facilities) THEN 'rejected'
            WHEN municipio NOT IN (SELECT municipio_cod_correios FROM load_dim_localities)
                THEN 'unknown_municipality'
            WHEN NOT EXISTS (
                FROM load_dim_localities
                WHERE municipio_cod_correios = municipio AND bairro_nome = clean_name
            ) THEN 'unknown_neighbourhood'
            WHEN nullif(tipo_estabelecimento, '') IS NULL THEN 'blank_facility_type'
            WHEN nullif(tipo_prestador, '') IS NULL THEN 'blank_provider_type'
            ELSE 'loaded'
        END AS outcome
    FROM judged_registry
)
SELECT municipio, outcome, count(*) AS row_count, count(DISTINCT co_unidade) AS facilities
FROM outcomes
GROUP BY ALL
