-- uses: car_years, stage_clean_cars
SELECT marca, modelo, ano, count(*) AS cars, sum(y.covered_days)::BIGINT AS covered_days,
       sum(y.claims)::BIGINT AS claims, sum(y.claims)::DOUBLE * 365.25 / sum(y.covered_days) AS frequency
FROM car_years y
LEFT JOIN (FROM stage_clean_cars QUALIFY linha = max(linha) OVER (PARTITION BY id)) ON id = carro_cod_carro
GROUP BY ALL
