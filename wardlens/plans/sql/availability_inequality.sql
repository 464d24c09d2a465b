-- uses: neighbourhood_supply
WITH inhabited AS (
    SELECT *, facilities / populacao AS rate FROM neighbourhood_supply WHERE populacao > 0
), gaps AS (
    SELECT
        municipio,
        sum(abs(a.facilities * b.populacao - b.facilities * a.populacao)) / 2 AS facility_gap,
        sum(abs(a.leitos_sus * b.populacao - b.leitos_sus * a.populacao)) / 2 AS bed_gap
    FROM inhabited a
    JOIN inhabited b USING (municipio)
    GROUP BY municipio
)
SELECT
    municipio,
    count(*) AS neighbourhoods,
    max(facility_gap) / nullif(sum(populacao) * sum(facilities), 0) AS gini_facilities,
    max(bed_gap) / nullif(sum(populacao) * sum(leitos_sus), 0) AS gini_leitos_sus,
    CASE
        WHEN count(income) >= 3
            AND count(DISTINCT income) > 1
            AND count(DISTINCT rate) FILTER (income IS NOT NULL) > 1
        THEN corr(income, rate)
    END AS income_correlation
FROM inhabited
JOIN gaps USING (municipio)
GROUP BY municipio
