-- uses: fato_sinistros
SELECT f.*, cidade, marca, modelo
FROM fato_sinistros f
JOIN dim_cidades ON id_cidade = sk_cidade
JOIN dim_carros_marcas ON id_carro_marca = sk_carro_marca
JOIN dim_carros_modelos ON id_carro_modelo = sk_carro_modelo
