-- uses: current_facilities, offered_services
WITH service_lists AS (
    SELECT
        co_unidade, list(co_servico) AS services,
        list(co_servico) FILTER (is_public) AS sus_services
    FROM offered_services
    GROUP BY co_unidade
), accreditation_lists AS (
    SELECT co_unidade, list_distinct(list(lower(co_habilitacao))) AS accreditations
    FROM estabelecimentos_habilitacoes
    GROUP BY co_unidade
)
SELECT
    co_unidade, municipio, regiao_nome, no_fantasia, tipo_estabelecimento, atende_sus,
    latitude, longitude, leitos, leitos_sus,
    list_sort(coalesce(services, [])) AS services,
    list_sort(coalesce(sus_services, [])) AS sus_services,
    list_sort(coalesce(accreditations, [])) AS accreditations
FROM current_facilities
LEFT JOIN service_lists USING (co_unidade)
LEFT JOIN accreditation_lists USING (co_unidade)
WHERE latitude IS NOT NULL
