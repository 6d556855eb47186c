-- uses: staged_policies
SELECT *, row_number() OVER (ORDER BY sk_cliente, sk_carro) AS id_apolice
FROM (SELECT cliente_cod_cliente AS sk_cliente, carro_cod_carro AS sk_carro, count(cod_apolice) AS qtde_apolices,
             count(*) FILTER (end_date < TIMESTAMP '2021-06-30 12:00:00') AS qtde_apolices_vigentes
      FROM staged_policies
      WHERE readable AND cliente_cod_cliente IS NOT NULL AND carro_cod_carro IS NOT NULL
      GROUP BY ALL)
