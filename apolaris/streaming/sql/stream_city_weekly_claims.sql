-- uses: staged_claims
SELECT week_start, cidade, count(*) FILTER (recebido_em < week_start + 35) AS on_time_rows,
       count(*) FILTER (recebido_em >= week_start + 35) AS late_rows
FROM (SELECT *, claim_date - (isodow(claim_date) - 1)::INT AS week_start FROM staged_claims)
WHERE claim_date IS NOT NULL
GROUP BY ALL
