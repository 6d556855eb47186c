-- uses: staged_policies
SELECT cod_apolice, cliente_cod_cliente, carro_cod_carro, recebido_em, start_date,
       coalesce(end_date, DATE '10000-01-01') AS end_date
FROM staged_policies
WHERE start_date < end_date OR (start_date IS NOT NULL AND data_fim_vigencia IS NULL)
