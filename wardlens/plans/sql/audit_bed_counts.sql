-- uses: merge_bed_corrections
WITH compared AS (
    SELECT r.*, median(o.qt_exist::DOUBLE) AS usual_beds
    FROM merge_bed_corrections r
    LEFT JOIN merge_bed_corrections o
        ON o.co_unidade = r.co_unidade AND o.co_leito = r.co_leito
        AND o.competencia <> r.competencia AND o.qt_exist > 0
    GROUP BY ALL
), judged AS (
    SELECT *, unnest([
        if(qt_exist IS NULL OR qt_sus IS NULL, 'missing', NULL),
        if(qt_exist < 0 OR qt_sus < 0, 'negative', NULL),
        if(qt_exist >= 0 AND qt_sus > qt_exist, 'sus_exceeds_total', NULL),
        if(qt_exist > 10 * usual_beds, 'spike', NULL)
    ]) AS fault
    FROM compared
)
SELECT co_unidade, competencia, co_leito, fault, qt_exist, qt_sus, usual_beds
FROM judged
WHERE fault IS NOT NULL
