-- uses: stage_clean_cars
SELECT marca, data_criacao, min(linha) AS id_carro_marca FROM stage_clean_cars GROUP BY ALL
