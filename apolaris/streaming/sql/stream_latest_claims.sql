-- uses: staged_claims
SELECT cod_sinistro, linha, claim_date, cidade, carro_cod_carro, count(*) OVER (PARTITION BY cod_sinistro) AS rows_seen
FROM staged_claims
WHERE cod_sinistro IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cod_sinistro ORDER BY recebido_em DESC, linha DESC) = 1
