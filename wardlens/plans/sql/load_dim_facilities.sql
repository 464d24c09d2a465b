-- uses: clean_registry
SELECT
    uuid_of([
        'dim_estabelecimentos', co_unidade, co_cnes, no_razao_social, no_fantasia, no_logradouro,
        nu_endereco, no_complemento, co_cep,
        (nu_latitude::DECIMAL(38, 14) * 100000000000000)::BIGINT::VARCHAR,
        (nu_longitude::DECIMAL(38, 14) * 100000000000000)::BIGINT::VARCHAR,
        no_bairro, tipo_estabelecimento, tipo_prestador, atende_sus,
        epoch_us(dt_atualizacao)::VARCHAR
    ]) AS id,
    co_unidade AS codigo_unidade, co_cnes AS cnes, no_razao_social AS razao_social,
    no_fantasia AS nome_fantasia, no_logradouro AS logradouro, nu_endereco AS endereco,
    no_complemento AS complemento, co_cep AS cep, nu_latitude AS latitude, nu_longitude AS longitude
FROM (SELECT DISTINCT * FROM clean_registry)
WHERE length(rtrim(co_unidade, ' ')) <= 13
    AND coalesce(length(rtrim(co_cnes, ' ')), 0) <= 7
    AND coalesce(length(rtrim(co_cep, ' ')), 0) <= 8
