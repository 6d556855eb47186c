-- uses: staged_claims, staged_policies
WITH loads(is_old, cutoff) AS (
    VALUES (true, TIMESTAMP '2021-01-01'), (false, TIMESTAMP 'infinity')
), claims AS (
    FROM staged_claims JOIN loads ON recebido_em < cutoff
), policies AS (
    FROM staged_policies JOIN loads ON recebido_em < cutoff
    WHERE cliente_cod_cliente IS NOT NULL AND carro_cod_carro IS NOT NULL
), cars AS (
    SELECT is_old, linha, id AS carro_cod_carro, CLEANED(marca) AS marca, CLEANED(modelo) AS modelo
    FROM cargas_carro JOIN loads ON recebido_em < cutoff
), members(is_old, table_name, identity, id) AS (
    SELECT is_old, 'dim_cidades', [cidade], min(linha) FROM claims GROUP BY ALL
    UNION ALL SELECT is_old, 'dim_carros_marcas', [marca], min(linha) FROM cars GROUP BY ALL
    UNION ALL SELECT is_old, 'dim_carros_modelos', [modelo], min(linha) FROM cars GROUP BY ALL
), ids AS (
    FROM members
    UNION
    SELECT is_old, 'fato_apolices', [cliente_cod_cliente::VARCHAR, carro_cod_carro::VARCHAR],
           dense_rank() OVER (PARTITION BY is_old ORDER BY cliente_cod_cliente, carro_cod_carro)
    FROM policies WHERE readable
    UNION
    SELECT claims.is_old, 'fato_sinistros',
           [claim_date::VARCHAR, cidade, marca, modelo, cliente_cod_cliente::VARCHAR, carro_cod_carro::VARCHAR],
           dense_rank() OVER (PARTITION BY claims.is_old
                              ORDER BY claim_date, c.id, b.id, m.id, cliente_cod_cliente, carro_cod_carro)
    FROM claims JOIN policies USING (is_old, carro_cod_carro) LEFT JOIN cars USING (is_old, carro_cod_carro)
    JOIN members c ON c.is_old = claims.is_old AND c.table_name = 'dim_cidades' AND c.identity = [cidade]
    JOIN members b ON b.is_old = claims.is_old AND b.table_name = 'dim_carros_marcas' AND b.identity = [marca]
    JOIN members m ON m.is_old = claims.is_old AND m.table_name = 'dim_carros_modelos' AND m.identity = [modelo]
    WHERE claim_date IS NOT NULL
)
SELECT table_name, max(id) FILTER (is_old) AS old_id, max(id) FILTER (NOT is_old) AS new_id,
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed'
            WHEN old_id = new_id THEN 'kept' ELSE 'moved' END AS status
FROM ids
GROUP BY table_name, identity
