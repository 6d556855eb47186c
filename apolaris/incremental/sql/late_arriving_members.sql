WITH referring(entity, source_id, recebido_em) AS (
    SELECT 'car', carro_cod_carro, recebido_em FROM cargas_sinistro
    UNION ALL SELECT 'car', carro_cod_carro, recebido_em FROM cargas_apolice
    UNION ALL SELECT 'client', cliente_cod_cliente, recebido_em FROM cargas_apolice
), arrivals(entity, source_id, first_arrived) AS (
    SELECT 'car', id, min(recebido_em) FROM cargas_carro GROUP BY id
    UNION ALL SELECT 'client', cod_cliente, min(recebido_em) FROM cargas_cliente GROUP BY cod_cliente
)
SELECT entity, source_id, min(recebido_em) AS first_referred, first_arrived,
       count(*) FILTER (first_arrived IS NULL OR first_arrived > recebido_em) AS early_rows,
       if(first_arrived IS NULL, 'placeholder', 'resolved') AS status
FROM referring LEFT JOIN arrivals USING (entity, source_id)
WHERE source_id IS NOT NULL
GROUP BY entity, source_id, first_arrived
HAVING early_rows > 0
