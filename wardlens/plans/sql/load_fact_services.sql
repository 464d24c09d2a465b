-- uses: service_links
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY
                parent, member, ds_servico_especializado,
                ambulatorial_sus, ambulatorial, hospitalar_sus, hospitalar
        ) AS copy_number
    FROM service_links
)
SELECT
    uuid_of([
        'fact_estabelecimentos_servicos', parent, member, ds_servico_especializado,
        ambulatorial_sus::VARCHAR, ambulatorial::VARCHAR, hospitalar_sus::VARCHAR,
        hospitalar::VARCHAR, copy_number::VARCHAR
    ]) AS id,
    * EXCLUDE (parent, member, copy_number)
FROM numbered
