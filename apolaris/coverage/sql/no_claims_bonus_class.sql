-- uses: car_years
SELECT carro_cod_carro, ano, claims,
       list_reduce(list(claims) OVER (PARTITION BY carro_cod_carro ORDER BY ano),
                   lambda class, n: if(n = 0, least(class + 1, 10), greatest(class - n, 0)), 0)::INT AS bonus_class
FROM car_years
WHERE ano <= 2020
