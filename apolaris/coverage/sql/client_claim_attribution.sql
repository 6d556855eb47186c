-- uses: fato_sinistros, client_car_bridge, claims_to_policy_in_force
SELECT sk_cliente, sum(in_fact)::BIGINT AS fact_claims, sum(shared) AS shared_claims,
       sum(covered)::BIGINT AS covered_claims
FROM (SELECT sk_cliente, qtde_sinistros, 0, 0 FROM fato_sinistros
      UNION ALL
      SELECT sk_cliente, 0, weight, 0 FROM staged_claims JOIN client_car_bridge ON sk_carro = carro_cod_carro
      WHERE cod_sinistro IS NOT NULL AND claim_date IS NOT NULL
      UNION ALL
      SELECT cliente_cod_cliente, 0, 0, 1 FROM claims_to_policy_in_force WHERE cod_sinistro IS NOT NULL
     ) AS credits(sk_cliente, in_fact, shared, covered)
WHERE sk_cliente IS NOT NULL
GROUP BY sk_cliente
