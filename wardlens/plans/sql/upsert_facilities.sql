WITH delivered AS (
    SELECT *, coalesce(dt_atualizacao >= TIMESTAMPTZ '2024-04-01 00:00:00+00', false) AS is_second
    FROM estabelecimentos
    WHERE co_unidade IS NOT NULL
)
SELECT
    uuid_of(['facilities', co_unidade]) AS id,
    * EXCLUDE (is_second),
    CASE
        WHEN bool_and(is_second) OVER (PARTITION BY co_unidade) THEN 'inserted'
        WHEN is_second THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM delivered
QUALIFY 1 = row_number() OVER (
    PARTITION BY co_unidade
    ORDER BY
        dt_atualizacao DESC, co_cnes DESC, no_razao_social DESC, no_fantasia DESC,
        no_logradouro DESC, nu_endereco DESC, no_complemento DESC, co_cep DESC,
        nu_latitude DESC, nu_longitude DESC, no_bairro DESC, tipo_estabelecimento DESC,
        tipo_prestador DESC, atende_sus DESC
)
