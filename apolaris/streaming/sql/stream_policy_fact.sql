-- uses: fato_apolices
SELECT sk_cliente, sk_carro, qtde_apolices, qtde_apolices_vigentes, max(recebido_em) AS last_received
FROM fato_apolices JOIN staged_policies ON cliente_cod_cliente = sk_cliente AND carro_cod_carro = sk_carro AND readable
GROUP BY ALL
