-- uses: staged_claims
WITH openings AS (
    SELECT carro_cod_carro, claim_date AS first_date
    FROM (SELECT DISTINCT carro_cod_carro, claim_date FROM staged_claims WHERE claim_date IS NOT NULL)
    QUALIFY coalesce(claim_date - lag(claim_date) OVER (PARTITION BY carro_cod_carro ORDER BY claim_date) > 7, true)
)
SELECT o.carro_cod_carro, first_date, max(claim_date) AS last_date, count(*) AS claim_rows
FROM staged_claims s ASOF JOIN openings o ON s.carro_cod_carro = o.carro_cod_carro AND claim_date >= first_date
GROUP BY ALL
