-- uses: facility_month_bed_totals
WITH counted AS (
    SELECT co_unidade, competencia, leitos, leitos_sus
    FROM facility_month_bed_totals
    SEMI JOIN estabelecimentos USING (co_unidade)
    WHERE leitos IS NOT NULL
)
SELECT * FROM counted
WHERE competencia = '2024/02'
    AND co_unidade NOT IN (SELECT co_unidade FROM counted WHERE competencia = '2024/03')
