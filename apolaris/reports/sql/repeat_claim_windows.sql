-- uses: staged_claims
WITH daily AS (
    SELECT carro_cod_carro, claim_date, count(DISTINCT cod_sinistro) AS claims
    FROM staged_claims WHERE cod_sinistro IS NOT NULL GROUP BY ALL
)
SELECT d.carro_cod_carro, d.claim_date, d.claims,
       (sum(p.claims) FILTER (d.claim_date - p.claim_date < 30))::BIGINT AS claims_30,
       (sum(p.claims) FILTER (d.claim_date - p.claim_date < 365))::BIGINT AS claims_365,
       min(nullif(d.claim_date - p.claim_date, 0))::INT AS days_since_previous
FROM daily d JOIN daily p ON p.carro_cod_carro = d.carro_cod_carro AND p.claim_date <= d.claim_date
GROUP BY ALL
