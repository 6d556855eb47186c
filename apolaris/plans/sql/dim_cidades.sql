-- uses: staged_claims
SELECT cidade, DATE '2021-06-30' AS data_criacao, min(linha) AS id_cidade FROM staged_claims GROUP BY cidade
