-- uses: month_capacity
SELECT
    id, ano, mes, codigo_unidade, nome_fantasia, bairro_cod_correios, tipo_estabelecimento,
    tipo_prestador, leitos, leitos_sus, atende_sus
FROM month_capacity
