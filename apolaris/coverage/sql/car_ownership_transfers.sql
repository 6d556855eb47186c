-- uses: staged_policies
WITH takeovers AS (
    SELECT *, lag(client) OVER (PARTITION BY carro_cod_carro ORDER BY start_date, client) AS from_client
    FROM (SELECT DISTINCT carro_cod_carro, cliente_cod_cliente AS client, start_date FROM staged_policies
          WHERE carro_cod_carro IS NOT NULL AND cliente_cod_cliente IS NOT NULL AND start_date IS NOT NULL)
    QUALIFY from_client IS DISTINCT FROM client
)
SELECT carro_cod_carro, (row_number() OVER car - 1)::INT AS transfer_no, from_client, client AS to_client,
       start_date AS transfer_date, (start_date - lag(start_date) OVER car)::INT AS days_held
FROM takeovers
WINDOW car AS (PARTITION BY carro_cod_carro ORDER BY start_date, client)
QUALIFY transfer_no > 0
