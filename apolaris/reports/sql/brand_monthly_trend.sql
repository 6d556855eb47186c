-- uses: fato_sinistros, dim_calendario
WITH monthly AS (
    SELECT sk_carro_marca, sk_data // 10000 AS fact_year, fact_year * 12 + sk_data // 100 % 100 AS fact_month,
           sum(qtde_sinistros) AS total
    FROM fato_sinistros GROUP BY ALL
)
SELECT *, (claims - year_before) / nullif(year_before, 0) AS growth
FROM (SELECT id_carro_marca AS sk_carro_marca, marca, ano, mes,
             sum(if(fact_month = ano * 12 + mes, total, 0))::BIGINT AS claims,
             sum(if(fact_year = ano, total, 0))::BIGINT AS year_to_date,
             sum(if(fact_month > ano * 12 + mes - 12, total, 0))::BIGINT AS trailing_12,
             sum(if(fact_month = ano * 12 + mes - 12, total, 0))::BIGINT AS year_before
      FROM dim_carros_marcas
      JOIN dim_calendario ON dia = 1 AND data BETWEEN '2015-01-01' AND '2021-06-01'
      LEFT JOIN monthly ON monthly.sk_carro_marca = id_carro_marca AND fact_month <= ano * 12 + mes
      GROUP BY id_carro_marca, marca, ano, mes)
