-- uses: staged_claims, stage_clean_cars, dim_cidades, dim_carros_marcas, dim_carros_modelos
SELECT s.linha, c.linha AS car_linha, s.cod_sinistro, strftime(s.claim_date, '%Y%m%d')::INT AS sk_data,
       id_cidade AS sk_cidade, id_carro_marca AS sk_carro_marca, id_carro_modelo AS sk_carro_modelo,
       p.cliente_cod_cliente AS sk_cliente, s.carro_cod_carro AS sk_carro
FROM staged_claims s
LEFT JOIN stage_clean_cars c ON c.id = s.carro_cod_carro
LEFT JOIN (SELECT DISTINCT cliente_cod_cliente, carro_cod_carro FROM cargas_apolice) p
       ON p.carro_cod_carro = s.carro_cod_carro
LEFT JOIN dim_cidades city ON city.cidade IS NOT DISTINCT FROM s.cidade
LEFT JOIN dim_carros_marcas brand ON brand.marca IS NOT DISTINCT FROM c.marca
LEFT JOIN dim_carros_modelos model ON model.modelo IS NOT DISTINCT FROM c.modelo
