-- uses: described_claims_fact, dim_calendario
SELECT sk_cidade, cidade, ano,
       sum(if(isodow(data) = 1, qtde_sinistros, 0))::BIGINT AS seg,
       sum(if(isodow(data) = 2, qtde_sinistros, 0))::BIGINT AS ter,
       sum(if(isodow(data) = 3, qtde_sinistros, 0))::BIGINT AS qua,
       sum(if(isodow(data) = 4, qtde_sinistros, 0))::BIGINT AS qui,
       sum(if(isodow(data) = 5, qtde_sinistros, 0))::BIGINT AS sex,
       sum(if(isodow(data) = 6, qtde_sinistros, 0))::BIGINT AS sab,
       sum(if(isodow(data) = 7, qtde_sinistros, 0))::BIGINT AS dom,
       sum(qtde_sinistros)::BIGINT AS total
FROM described_claims_fact JOIN dim_calendario ON id_calendario = sk_data
GROUP BY ALL
