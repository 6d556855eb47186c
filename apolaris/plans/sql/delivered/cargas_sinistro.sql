-- uses: scan_csv_latin1
SELECT record_no AS linha, record_id AS cod_sinistro, data_sinistro, local_sinistro, carro_cod_carro
FROM scan_csv_latin1 WHERE kind = 'CargasSinistro'
