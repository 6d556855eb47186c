-- uses: policy_cover
WITH shared AS (
    SELECT a.carro_cod_carro, a.cod_apolice AS policy_a, b.cod_apolice AS policy_b,
           greatest(a.start_date, b.start_date) AS start_date,
           least(a.end_date, b.end_date, DATE '2021-07-01') AS end_date
    FROM policy_cover a JOIN policy_cover b ON a.carro_cod_carro = b.carro_cod_carro AND a.cod_apolice < b.cod_apolice
)
SELECT carro_cod_carro, policy_a, policy_b, min(shared_day) AS first_day, max(shared_day) AS last_day,
       count(DISTINCT shared_day)::INT AS shared_days
FROM (SELECT *, start_date + unnest(range(end_date - start_date))::INT AS shared_day FROM shared)
GROUP BY ALL
