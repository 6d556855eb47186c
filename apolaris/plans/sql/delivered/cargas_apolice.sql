-- uses: scan_csv_latin1
SELECT cliente_cod_cliente, carro_cod_carro FROM scan_csv_latin1 WHERE kind = 'CargasApolice'
