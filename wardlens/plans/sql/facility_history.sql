-- uses: clean_registry, official_names, dated_bed_rows
WITH winners AS (
    SELECT
        *,
        abs(nu_latitude) <= 90 AND abs(nu_longitude) <= 180
            AND NOT (nu_latitude = 0 AND nu_longitude = 0) AS has_point
    FROM clean_registry
    WHERE co_unidade IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY co_unidade, dt_atualizacao
        ORDER BY
            co_cnes DESC, no_razao_social DESC, no_fantasia DESC, no_logradouro DESC,
            nu_endereco DESC, no_complemento DESC, co_cep DESC, nu_latitude DESC, nu_longitude DESC,
            no_bairro DESC, tipo_estabelecimento DESC, tipo_prestador DESC, atende_sus DESC
    )
), states AS (
    SELECT co_unidade, dt_atualizacao, {
        bairro_cod_correios: bairro_cod_correios,
        no_fantasia: no_fantasia,
        tipo_estabelecimento: lower(nullif(tipo_estabelecimento, '')),
        tipo_prestador: lower(nullif(tipo_prestador, '')),
        atende_sus: coalesce(atende_sus = 'Sim', false),
        latitude: if(has_point, nu_latitude, NULL),
        longitude: if(has_point, nu_longitude, NULL)
    } AS state
    FROM winners
    LEFT JOIN official_names o ON o.municipio = left(co_unidade, 6) AND o.bairro_nome = no_bairro
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY co_unidade ORDER BY dt_atualizacao NULLS FIRST)
), periods AS (
    SELECT
        co_unidade, (row_number() OVER in_time)::INTEGER AS version,
        if(version > 1, dt_atualizacao, NULL) AS valid_from,
        lead(dt_atualizacao) OVER in_time AS valid_to, state
    FROM changes
    WINDOW in_time AS (PARTITION BY co_unidade ORDER BY dt_atualizacao NULLS FIRST)
), credited AS (
    SELECT
        p.*, count(DISTINCT competencia) AS bed_months,
        coalesce(sum(sus_beds), 0)::BIGINT AS sus_bed_months
    FROM periods p
    LEFT JOIN dated_bed_rows b
        ON b.co_unidade = p.co_unidade
        AND coalesce(epoch_us(first_day) >= epoch_us(valid_from), true)
        AND coalesce(epoch_us(first_day) < epoch_us(valid_to), true)
    GROUP BY ALL
)
SELECT co_unidade, version, valid_from, valid_to, state.*, bed_months, sus_bed_months FROM credited
