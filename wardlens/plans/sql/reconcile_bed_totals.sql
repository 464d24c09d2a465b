-- uses: month_capacity
WITH reported AS (
    SELECT co_unidade, coalesce(sum(qt_exist), 0)::BIGINT AS source_beds
    FROM rl_estab_complementar
    WHERE co_unidade IS NOT NULL AND competencia = '2024/03'
    GROUP BY co_unidade
), compared AS (
    SELECT
        co_unidade, source_beds, count(codigo_unidade) AS capacity_rows,
        coalesce(sum(leitos), 0)::BIGINT AS fact_beds
    FROM reported
    LEFT JOIN month_capacity ON codigo_unidade = co_unidade
    GROUP BY ALL
)
SELECT
    *,
    fact_beds - source_beds AS difference,
    if(c.capacity_rows = 0, 'lost', if(fact_beds = source_beds, 'equal', 'multiplied')) AS verdict
FROM compared c
