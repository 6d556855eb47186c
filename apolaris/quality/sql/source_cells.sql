WITH source_rows(table_name, source_id, cells) AS (
    SELECT 'cargas_carro', id,
           MAP {'id': id::VARCHAR, 'marca': marca, 'modelo': modelo, 'chassi': chassi, 'placa': placa, 'cor': cor}
    FROM cargas_carro
    UNION ALL
    SELECT 'cargas_cliente', cod_cliente, MAP {'cod_cliente': cod_cliente::VARCHAR, 'nome': nome, 'cpf': cpf}
    FROM cargas_cliente
    UNION ALL
    SELECT 'cargas_apolice', cod_apolice,
           MAP {'cod_apolice': cod_apolice::VARCHAR, 'data_inicio_vigencia': data_inicio_vigencia,
                'data_fim_vigencia': data_fim_vigencia, 'cliente_cod_cliente': cliente_cod_cliente::VARCHAR,
                'carro_cod_carro': carro_cod_carro::VARCHAR}
    FROM cargas_apolice
    UNION ALL
    SELECT 'cargas_sinistro', cod_sinistro,
           MAP {'cod_sinistro': cod_sinistro::VARCHAR, 'data_sinistro': data_sinistro,
                'local_sinistro': local_sinistro, 'carro_cod_carro': carro_cod_carro::VARCHAR}
    FROM cargas_sinistro
)
SELECT *, CLEANED(raw) AS cleaned
FROM (SELECT table_name, source_id, row_no, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS raw
      FROM (SELECT *, row_number() OVER () AS row_no FROM source_rows))
