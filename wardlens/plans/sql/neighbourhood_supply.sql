-- Every neighbourhood with the current facilities and beds placed in it.
-- uses: current_facilities
SELECT
    l.municipio_cod_correios AS municipio, l.regiao_nome, bairro_cod_correios, l.bairro_nome,
    l.bairro_populacao AS populacao, l.bairro_renda_media AS income,
    count(co_unidade) AS facilities, count(*) FILTER (atende_sus) AS sus_facilities,
    coalesce(sum(leitos), 0) AS leitos, coalesce(sum(leitos_sus), 0) AS leitos_sus
FROM localidades l
LEFT JOIN current_facilities USING (bairro_cod_correios)
GROUP BY ALL
