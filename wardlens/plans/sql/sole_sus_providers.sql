-- uses: offered_services
WITH sole AS (
    SELECT
        left(o.co_unidade, 6) AS municipio, co_servico,
        min(o.co_unidade) FILTER (is_public) AS co_unidade, count(*) - 1 AS other_providers
    FROM offered_services o
    GROUP BY 1, 2
    HAVING count(*) FILTER (is_public) = 1
)
SELECT *, count(*) OVER (PARTITION BY co_unidade) AS services_at_risk FROM sole
