-- uses: claim_detail
SELECT *, row_number() OVER (ORDER BY sk_data, sk_cidade, sk_carro_marca, sk_carro_modelo, sk_cliente, sk_carro)
              AS id_sinistro
FROM (SELECT sk_data, sk_cidade, sk_carro_marca, sk_carro_modelo, sk_cliente, sk_carro,
             count(cod_sinistro) AS qtde_sinistros
      FROM claim_detail
      WHERE COLUMNS('^sk_') IS NOT NULL
      GROUP BY ALL)
