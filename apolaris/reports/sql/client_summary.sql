-- uses: dim_clientes, fato_apolices, fato_sinistros
SELECT id_cliente, coalesce(dimension_rows, 0) AS dimension_rows, nome, coalesce(cars, 0) AS cars,
       coalesce(policies, 0)::BIGINT AS policies, coalesce(expired, 0)::BIGINT AS expired_policies,
       coalesce(claims, 0)::BIGINT AS claims, coalesce(cities, 0) AS claim_cities, last_claim_key
FROM (SELECT id_cliente, count(*) AS dimension_rows, min(nome) AS nome
      FROM dim_clientes WHERE id_cliente IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT sk_cliente AS id_cliente, count(*) AS cars, sum(qtde_apolices) AS policies,
                  sum(qtde_apolices_vigentes) AS expired
           FROM fato_apolices GROUP BY ALL) USING (id_cliente)
FULL JOIN (SELECT sk_cliente AS id_cliente, sum(qtde_sinistros) AS claims, count(DISTINCT sk_cidade) AS cities,
                  max(sk_data) AS last_claim_key
           FROM fato_sinistros GROUP BY ALL) USING (id_cliente)
