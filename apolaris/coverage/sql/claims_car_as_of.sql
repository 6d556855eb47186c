-- uses: staged_claims
SELECT s.linha, cod_sinistro, carro_cod_carro, claim_date, c.linha AS car_linha, CLEANED(marca) AS marca,
       CLEANED(modelo) AS modelo, CLEANED(placa) AS placa, CLEANED(cor) AS cor
FROM staged_claims s LEFT JOIN cargas_carro c ON id = carro_cod_carro AND c.recebido_em::DATE <= claim_date
WHERE claim_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.linha ORDER BY c.recebido_em DESC, c.linha DESC) = 1
