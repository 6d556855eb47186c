-- uses: staged_claims
SELECT cod_sinistro, lag(cod_sinistro) OVER place AS previous_claim, carro_cod_carro, cidade, claim_date,
       (claim_date - lag(claim_date) OVER place)::INT AS days_apart
FROM (FROM staged_claims WHERE cod_sinistro IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY cod_sinistro ORDER BY recebido_em DESC, linha DESC) = 1)
WHERE carro_cod_carro IS NOT NULL AND claim_date IS NOT NULL
WINDOW place AS (PARTITION BY carro_cod_carro, cidade ORDER BY claim_date, cod_sinistro)
QUALIFY days_apart <= 1
