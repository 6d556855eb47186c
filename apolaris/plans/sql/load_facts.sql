-- uses: fato_sinistros, fato_apolices
SELECT 'fato_sinistros' AS table_name, id_sinistro AS fact_id, sk_data, sk_cidade, sk_carro_marca, sk_carro_modelo,
       sk_cliente, sk_carro, qtde_sinistros AS qtde, NULL::BIGINT AS qtde_apolices_vigentes
FROM fato_sinistros
UNION ALL
SELECT 'fato_apolices', id_apolice, NULL, NULL, NULL, NULL, sk_cliente, sk_carro, qtde_apolices, qtde_apolices_vigentes
FROM fato_apolices
