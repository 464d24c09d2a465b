-- uses: dated_bed_rows
SELECT co_unidade, competencia, co_leito, qt_exist, qt_sus, dt_atualizacao
FROM dated_bed_rows
WHERE co_leito IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY co_unidade, competencia, co_leito
    ORDER BY dt_atualizacao DESC, qt_exist DESC, qt_sus DESC
)
