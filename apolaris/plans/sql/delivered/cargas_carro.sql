-- uses: scan_csv_latin1
SELECT record_no AS linha, record_id AS id, marca, modelo, chassi, placa, cor
FROM scan_csv_latin1 WHERE kind = 'CargasCarro'
