-- uses: policy_cover
SELECT cod_apolice, cliente_cod_cliente, carro_cod_carro,
       first_day + unnest(range(least(end_date, DATE '2031-01-01') - first_day))::INT AS covered_day
FROM (SELECT *, greatest(start_date, DATE '1999-12-31') AS first_day FROM policy_cover)
