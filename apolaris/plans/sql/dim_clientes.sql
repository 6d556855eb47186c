-- uses: staged_clients
SELECT DISTINCT cod_cliente AS id_cliente, nome, cpf, DATE '2021-06-30' AS data_criacao FROM staged_clients
