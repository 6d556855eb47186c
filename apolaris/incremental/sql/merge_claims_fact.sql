-- uses: described_claims_fact
WITH old_cars AS (
    SELECT id, CLEANED(marca) AS marca, CLEANED(modelo) AS modelo FROM cargas_carro WHERE recebido_em < '2021-01-01'
), old_fact AS (
    SELECT strftime(claim_date, '%Y%m%d')::INT AS sk_data, cidade, marca, modelo, cliente_cod_cliente AS sk_cliente,
           carro_cod_carro AS sk_carro, count(cod_sinistro) AS old_qtde
    FROM staged_claims
    JOIN (SELECT DISTINCT cliente_cod_cliente, carro_cod_carro FROM cargas_apolice
          WHERE recebido_em < '2021-01-01' AND cliente_cod_cliente IS NOT NULL) USING (carro_cod_carro)
    LEFT JOIN old_cars ON id = carro_cod_carro
    WHERE recebido_em < '2021-01-01' AND claim_date IS NOT NULL
      AND (id IS NOT NULL OR (SELECT bool_or(marca IS NULL) AND bool_or(modelo IS NULL) FROM old_cars))
    GROUP BY ALL
)
SELECT *, CASE WHEN old_qtde IS NULL THEN 'insert' WHEN new_qtde IS NULL THEN 'delete'
               WHEN old_qtde = new_qtde THEN 'unchanged' ELSE 'update' END AS action
FROM (SELECT sk_data, cidade, marca, modelo, sk_cliente, sk_carro, max(old_qtde) AS old_qtde,
             max(qtde_sinistros) AS new_qtde
      FROM (FROM old_fact UNION ALL BY NAME FROM described_claims_fact)
      GROUP BY ALL)
