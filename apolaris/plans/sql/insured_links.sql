SELECT DISTINCT cliente_cod_cliente, carro_cod_carro
FROM cargas_apolice
WHERE cliente_cod_cliente IS NOT NULL AND carro_cod_carro IS NOT NULL
