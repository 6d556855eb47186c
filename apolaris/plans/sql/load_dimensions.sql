-- uses: dim_carros, dim_carros_marcas, dim_carros_modelos, dim_clientes, dim_cidades, dim_calendario
SELECT 'dim_clientes' AS table_name, id_cliente AS member_id, nome AS member, cpf, data_criacao FROM dim_clientes
UNION ALL SELECT 'dim_carros', id_carro, placa, NULL, data_criacao FROM dim_carros
UNION ALL SELECT 'dim_carros_marcas', id_carro_marca, marca, NULL, data_criacao FROM dim_carros_marcas
UNION ALL SELECT 'dim_carros_modelos', id_carro_modelo, modelo, NULL, data_criacao FROM dim_carros_modelos
UNION ALL SELECT 'dim_cidades', id_cidade, cidade, NULL, data_criacao FROM dim_cidades
UNION ALL SELECT 'dim_calendario', id_calendario, data::VARCHAR, NULL, NULL FROM dim_calendario
