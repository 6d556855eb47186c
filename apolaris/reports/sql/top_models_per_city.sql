-- uses: described_claims_fact
SELECT sk_cidade,
       (row_number() OVER (PARTITION BY sk_cidade ORDER BY claims DESC, sk_carro_marca, sk_carro_modelo))::INT AS place,
       cidade, marca, modelo, claims, claims / sum(claims) OVER (PARTITION BY sk_cidade) AS city_share
FROM (SELECT sk_cidade, sk_carro_marca, sk_carro_modelo, cidade, marca, modelo, sum(qtde_sinistros)::BIGINT AS claims
      FROM described_claims_fact GROUP BY ALL HAVING claims > 0)
QUALIFY place <= 3
