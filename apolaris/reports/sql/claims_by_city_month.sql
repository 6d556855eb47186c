-- uses: described_claims_fact, dim_calendario
SELECT sk_cidade, cidade, ano, mes, nome_mes, sum(qtde_sinistros)::BIGINT AS claims, count(DISTINCT sk_carro) AS cars,
       count(DISTINCT sk_cliente) AS clients
FROM described_claims_fact JOIN dim_calendario ON id_calendario = sk_data
GROUP BY ALL
