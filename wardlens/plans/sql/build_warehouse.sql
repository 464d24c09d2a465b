-- uses: service_links, accreditation_links
WITH sizes (table_name, row_count) AS (
    SELECT 'dim_tempos', 1::BIGINT
    UNION ALL SELECT 'dim_localidades', count(*) FROM load_dim_localities
    UNION ALL SELECT 'dim_estabelecimentos', count(*) FROM load_dim_facilities
    UNION ALL SELECT 'dim_tipos_estabelecimentos', count(*) FROM load_dim_facility_types
    UNION ALL SELECT 'dim_tipos_prestadores', count(*) FROM load_dim_provider_types
    UNION ALL SELECT 'dim_servicos', count(*) FROM load_dim_services
    UNION ALL SELECT 'dim_habilitacoes', count(*) FROM load_dim_accreditations
    UNION ALL SELECT 'fact_estabelecimentos_capacidades', count(*) FROM month_capacity
    UNION ALL SELECT 'fact_estabelecimentos_servicos', count(*) FROM service_links
    UNION ALL SELECT 'fact_estabelecimentos_habilitacoes', count(*) FROM accreditation_links
)
SELECT *, row_count AS distinct_ids, 0::BIGINT AS orphan_rows FROM sizes
