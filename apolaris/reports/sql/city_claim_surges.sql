-- uses: staged_claims
WITH daily AS (
    SELECT cidade, claim_date, count(DISTINCT cod_sinistro) AS claims
    FROM staged_claims WHERE claim_date IS NOT NULL AND cidade <> '' GROUP BY ALL
)
SELECT d.cidade, d.claim_date, d.claims, coalesce(sum(p.claims), 0)::BIGINT AS prior_claims,
       d.claims - prior_claims / 28 AS excess
FROM daily d LEFT JOIN daily p ON p.cidade = d.cidade AND d.claim_date - p.claim_date BETWEEN 1 AND 28
WHERE d.claims >= 3
GROUP BY d.cidade, d.claim_date, d.claims
HAVING 7 * d.claims > prior_claims
