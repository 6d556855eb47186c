-- uses: staged_claims
SELECT strftime(claim_date, '%Y%m')::INT AS claim_month, count(*) FILTER (recebido_em < '2021-06-01') AS claims_before,
       count(*) AS claims_after, count(DISTINCT (claim_date, cidade)) AS summary_rows,
       max(recebido_em) >= '2021-06-01' AS rewritten
FROM staged_claims
WHERE claim_date IS NOT NULL
GROUP BY claim_month
