-- The true values of what approx_service_reach estimates.
-- uses: offered_services
SELECT
    left(co_unidade, 2) AS estado, co_servico,
    count(DISTINCT co_unidade) AS facilities, count(DISTINCT left(co_unidade, 6)) AS municipalities
FROM offered_services
GROUP BY CUBE (1, 2)
