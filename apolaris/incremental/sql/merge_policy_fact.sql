-- uses: fato_apolices
WITH first_load AS (
    SELECT cliente_cod_cliente AS sk_cliente, carro_cod_carro AS sk_carro, count(cod_apolice) AS policies,
           count(*) FILTER (end_date < TIMESTAMP '2020-12-31 23:59:00') AS expired,
           row_number() OVER (ORDER BY cliente_cod_cliente, carro_cod_carro) AS old_id
    FROM staged_policies
    WHERE recebido_em < '2021-01-01' AND readable AND cliente_cod_cliente IS NOT NULL AND carro_cod_carro IS NOT NULL
    GROUP BY cliente_cod_cliente, carro_cod_carro
)
SELECT sk_cliente, sk_carro, qtde_apolices, qtde_apolices_vigentes,
       coalesce(old_id, (SELECT count(*) FROM first_load)
                        + row_number() OVER (PARTITION BY old_id IS NULL ORDER BY sk_cliente, sk_carro)) AS id_apolice,
       CASE WHEN old_id IS NULL THEN 'insert'
            WHEN policies = qtde_apolices AND expired = qtde_apolices_vigentes THEN 'unchanged'
            ELSE 'update' END AS action
FROM fato_apolices LEFT JOIN first_load USING (sk_cliente, sk_carro)
