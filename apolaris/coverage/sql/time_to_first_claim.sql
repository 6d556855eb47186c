-- uses: coverage_spells, staged_claims
WITH watched AS (
    SELECT carro_cod_carro, start_date, least(end_date - 1, DATE '2021-06-30') AS last_day
    FROM coverage_spells WHERE spell_no = 1 AND start_date <= '2021-06-30'
), cars AS (
    SELECT year(start_date)::INT AS entry_year, count(claim_date) > 0 AS had_event,
           (coalesce(min(claim_date), last_day) - start_date)::INT AS duration_days
    FROM watched w
    LEFT JOIN staged_claims s ON s.carro_cod_carro = w.carro_cod_carro AND claim_date BETWEEN start_date AND last_day
    GROUP BY w.carro_cod_carro, start_date, last_day
), events AS (
    SELECT entry_year, duration_days,
           (SELECT count(*) FROM cars c WHERE c.entry_year = e.entry_year AND c.duration_days >= e.duration_days)
               AS at_risk,
           count(*) AS event_cars
    FROM cars e WHERE had_event GROUP BY entry_year, duration_days
)
SELECT *, product(1 - event_cars / at_risk) OVER (PARTITION BY entry_year ORDER BY duration_days) AS claim_free
FROM events
