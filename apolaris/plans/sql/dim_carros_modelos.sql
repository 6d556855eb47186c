-- uses: stage_clean_cars
SELECT modelo, data_criacao, min(linha) AS id_carro_modelo FROM stage_clean_cars GROUP BY ALL
