-- uses: staged_policies, dim_clientes, load_facts
WITH active AS (
    SELECT cod_cliente FROM cargas_cliente WHERE recebido_em >= '2018-07-01'
    UNION SELECT cliente_cod_cliente FROM staged_policies
    WHERE recebido_em >= '2018-07-01' OR end_date IS NULL OR end_date >= '2018-07-01'
)
SELECT table_name, fact_id, CASE WHEN sk_cliente IN (FROM active) THEN sk_cliente END AS sk_cliente,
       NULL::VARCHAR AS nome, NULL::VARCHAR AS cpf, sk_carro, qtde
FROM load_facts
UNION ALL
SELECT 'dim_clientes', NULL, id_cliente, nome, cpf, NULL, NULL
FROM dim_clientes WHERE id_cliente IS NULL OR id_cliente IN (FROM active)
