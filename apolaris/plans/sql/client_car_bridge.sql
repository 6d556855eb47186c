SELECT cliente_cod_cliente AS sk_cliente, carro_cod_carro AS sk_carro, count(*) AS policy_rows,
       CASE WHEN sk_cliente IS NOT NULL AND sk_carro IS NOT NULL
            THEN 1 / count(cliente_cod_cliente) OVER (PARTITION BY carro_cod_carro) END AS weight
FROM cargas_apolice
GROUP BY cliente_cod_cliente, carro_cod_carro
