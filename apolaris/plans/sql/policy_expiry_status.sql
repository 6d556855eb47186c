-- uses: staged_policies
SELECT cod_apolice, cliente_cod_cliente, carro_cod_carro, start_date, end_date,
       CASE WHEN end_date <= DATE '2021-06-30' THEN 1 ELSE 0 END AS expired_flag,
       CASE WHEN start_date IS NULL OR NOT readable OR end_date <= start_date THEN 'unusable'
            WHEN expired_flag = 1 THEN 'expired'
            WHEN start_date > DATE '2021-06-30' THEN 'future'
            ELSE 'in_force' END AS status,
       CASE WHEN status = 'in_force' THEN (end_date - DATE '2021-06-30')::INT END AS days_left
FROM staged_policies
