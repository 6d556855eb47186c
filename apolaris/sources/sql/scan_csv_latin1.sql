-- uses: judged_lines
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY arquivo, linha) AS record_no, arquivo,
       record[id_header]::BIGINT AS record_id, record['Cliente_CodCliente']::BIGINT AS cliente_cod_cliente,
       record['Carro_CodCarro']::BIGINT AS carro_cod_carro, record['Marca'] AS marca, record['Modelo'] AS modelo,
       record['Chassi'] AS chassi, record['Placa'] AS placa, record['Cor'] AS cor, record['Nome'] AS nome,
       record['CPF'] AS cpf, record['DataInicioVigencia'] AS data_inicio_vigencia,
       record['DataFimVigencia'] AS data_fim_vigencia, record['DataSinistro'] AS data_sinistro,
       record['Local Sinistro'] AS local_sinistro
FROM judged_lines
WHERE outcome = 'accepted'
