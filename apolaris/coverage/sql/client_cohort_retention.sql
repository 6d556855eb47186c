-- uses: covered_days
WITH active AS (
    SELECT *, min(active_month) OVER (PARTITION BY cliente_cod_cliente) AS cohort
    FROM (SELECT DISTINCT cliente_cod_cliente, date_trunc('month', covered_day) AS active_month FROM covered_days
          WHERE cliente_cod_cliente IS NOT NULL AND covered_day BETWEEN '2000-01-01' AND '2021-06-30')
), grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort, DATE '2021-06-01')))::INT AS months_since
    FROM (SELECT cohort, count(DISTINCT cliente_cod_cliente) AS cohort_clients FROM active GROUP BY ALL)
)
SELECT strftime(g.cohort, '%Y%m')::INT AS cohort_month, months_since, cohort_clients,
       count(a.cohort) AS active_clients, active_clients / cohort_clients AS retention
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND date_diff('month', a.cohort, active_month) = months_since
GROUP BY g.cohort, months_since, cohort_clients
