SELECT
    co_habilitacao, no_habilitacao, count(*) AS row_count,
    if(no_habilitacao = 'NÃO ACHOU', no_habilitacao, 'DESCONHECIDO') AS loaded,
    if(no_habilitacao = 'NÃO ACHOU', 'DESCONHECIDO', no_habilitacao) AS intended
FROM estabelecimentos_habilitacoes
WHERE co_habilitacao IS NOT NULL
    AND no_habilitacao <= 'NÃO ACHOU'
    AND no_habilitacao <> 'DESCONHECIDO'
GROUP BY co_habilitacao, no_habilitacao
