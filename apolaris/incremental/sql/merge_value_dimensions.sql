SELECT table_name, member, coalesce(min(linha) FILTER (recebido_em < '2021-01-01'), min(linha)) AS member_id,
       if(min(recebido_em) < '2021-01-01', DATE '2020-12-31', DATE '2021-06-30') AS data_criacao,
       min(linha) AS rebuild_id
FROM (SELECT 'dim_cidades' AS table_name, CLEANED(local_sinistro) AS member, linha, recebido_em FROM cargas_sinistro
      UNION ALL SELECT 'dim_carros_marcas', CLEANED(marca), linha, recebido_em FROM cargas_carro
      UNION ALL SELECT 'dim_carros_modelos', CLEANED(modelo), linha, recebido_em FROM cargas_carro)
GROUP BY table_name, member
