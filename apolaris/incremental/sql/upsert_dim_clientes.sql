-- uses: staged_clients
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cod_cliente
                                 ORDER BY recebido_em DESC, nome DESC NULLS LAST, cpf DESC NULLS LAST) AS place
    FROM staged_clients WHERE cod_cliente IS NOT NULL
), first_load AS (
    FROM ranked WHERE recebido_em < '2021-01-01' QUALIFY place = min(place) OVER (PARTITION BY cod_cliente)
)
SELECT n.cod_cliente AS id_cliente, n.nome, n.cpf, n.recebido_em AS updated_at,
       CASE WHEN o.cod_cliente IS NULL THEN 'insert'
            WHEN o.nome IS DISTINCT FROM n.nome OR o.cpf IS DISTINCT FROM n.cpf THEN 'update'
            ELSE 'unchanged' END AS action
FROM ranked n LEFT JOIN first_load o ON o.cod_cliente = n.cod_cliente
WHERE n.place = 1
