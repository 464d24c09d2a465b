WITH reports AS (
    SELECT
        make_timestamp(epoch_us(dt_atualizacao))::DATE AS sent_on,
        CASE WHEN regexp_full_match(competencia, '[0-9]{4}/(0[1-9]|1[0-2])')
            THEN make_date(left(competencia, 4)::INTEGER, right(competencia, 2)::INTEGER, 1)
        END AS first_day,
        count(*) AS copies
    FROM rl_estab_complementar
    WHERE dt_atualizacao IS NOT NULL
    GROUP BY co_unidade, competencia, co_leito, qt_exist, qt_sus, dt_atualizacao
)
SELECT
    sent_on, sum(copies)::BIGINT AS received_rows, count(*) AS distinct_rows,
    count(*) FILTER (first_day IS NULL) AS malformed_rows,
    count(*) FILTER (sent_on >= first_day + INTERVAL 2 MONTH) AS late_rows
FROM reports
GROUP BY sent_on
