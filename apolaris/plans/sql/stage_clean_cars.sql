SELECT linha, id, CLEANED(marca) AS marca, CLEANED(modelo) AS modelo, CLEANED(chassi) AS chassi,
       CLEANED(placa) AS placa, CLEANED(cor) AS cor, DATE '2021-06-30' AS data_criacao
FROM cargas_carro
