-- uses: staged_policies
WITH terms AS (
    SELECT DISTINCT cliente_cod_cliente, carro_cod_carro, start_date, end_date
    FROM staged_policies WHERE cliente_cod_cliente IS NOT NULL AND carro_cod_carro IS NOT NULL AND start_date < end_date
)
SELECT t.*, CASE bool_or(s.cliente_cod_cliente = t.cliente_cod_cliente)
                 WHEN true THEN 'renewed' WHEN false THEN 'transferred' ELSE 'lapsed' END AS outcome
FROM terms t
LEFT JOIN terms s ON s.carro_cod_carro = t.carro_cod_carro AND s.start_date > t.start_date
                 AND s.end_date > t.end_date AND s.start_date <= t.end_date + 30
GROUP BY ALL
