-- uses: covered_days, dim_calendario
WITH daily AS (
    SELECT covered_day AS data, count(DISTINCT cod_apolice) AS policies, count(DISTINCT carro_cod_carro) AS cars,
           count(DISTINCT cliente_cod_cliente) AS clients
    FROM covered_days WHERE cod_apolice IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT a.start_date AS data, count(DISTINCT a.cod_apolice) AS started
    FROM policy_cover a
    ANTI JOIN policy_cover b
           ON b.cod_apolice = a.cod_apolice AND b.start_date < a.start_date AND a.start_date <= b.end_date
    GROUP BY ALL
), ends AS (
    SELECT a.end_date AS data, count(DISTINCT a.cod_apolice) AS ended
    FROM policy_cover a
    ANTI JOIN policy_cover b ON b.cod_apolice = a.cod_apolice AND b.start_date <= a.end_date AND a.end_date < b.end_date
    GROUP BY ALL
)
SELECT data AS calendar_day, coalesce(policies, 0) AS policies, coalesce(cars, 0) AS cars,
       coalesce(clients, 0) AS clients, coalesce(started, 0) AS started, coalesce(ended, 0) AS ended
FROM dim_calendario LEFT JOIN daily USING (data) LEFT JOIN starts USING (data) LEFT JOIN ends USING (data)
