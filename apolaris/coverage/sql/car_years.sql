-- uses: covered_days, staged_claims
SELECT d.carro_cod_carro, year(covered_day)::INT AS ano, count(DISTINCT covered_day) AS covered_days,
       count(DISTINCT cod_sinistro) AS claims, count(DISTINCT claim_date) AS claim_days
FROM covered_days d LEFT JOIN staged_claims s ON s.carro_cod_carro = d.carro_cod_carro AND claim_date = covered_day
WHERE d.carro_cod_carro IS NOT NULL AND covered_day BETWEEN '2000-01-01' AND '2021-06-30'
GROUP BY ALL
