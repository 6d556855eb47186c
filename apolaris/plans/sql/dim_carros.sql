-- uses: stage_clean_cars
SELECT DISTINCT id AS id_carro, placa, data_criacao FROM stage_clean_cars
