-- Each facility's distinct services, and whether it offers them through SUS.
SELECT
    co_unidade, lower(co_servico) AS co_servico,
    count(*) FILTER (ambulatorial_sus = 'Sim' OR hospitalar_sus = 'Sim') > 0 AS is_public
FROM estabelecimentos_servicos
WHERE co_unidade IS NOT NULL AND co_servico IS NOT NULL
GROUP BY 1, 2
