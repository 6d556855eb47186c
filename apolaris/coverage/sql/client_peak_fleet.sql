-- uses: policy_cover
WITH held AS (
    FROM policy_cover WHERE carro_cod_carro IS NOT NULL AND start_date <= '2021-06-30'
), fleets AS (
    SELECT cliente_cod_cliente, checked_day, count(DISTINCT carro_cod_carro) AS cars
    FROM (SELECT DISTINCT cliente_cod_cliente, start_date AS checked_day FROM held)
    JOIN held USING (cliente_cod_cliente)
    WHERE start_date <= checked_day AND checked_day < end_date
    GROUP BY ALL
)
FROM (SELECT cliente_cod_cliente, max(cars) AS peak_cars,
             first(checked_day ORDER BY cars DESC, checked_day) AS peak_date
      FROM fleets GROUP BY ALL)
JOIN (SELECT cliente_cod_cliente, count(DISTINCT carro_cod_carro) FILTER (end_date > '2021-06-30') AS current_cars,
             count(DISTINCT carro_cod_carro) AS cars_ever
      FROM held GROUP BY ALL) USING (cliente_cod_cliente)
