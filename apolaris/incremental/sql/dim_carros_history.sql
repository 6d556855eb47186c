WITH moments AS (
    SELECT id, recebido_em, CLEANED(marca) AS marca, CLEANED(modelo) AS modelo, CLEANED(placa) AS placa,
           CLEANED(cor) AS cor
    FROM cargas_carro WHERE id IS NOT NULL
    QUALIFY linha = max(linha) OVER (PARTITION BY id, recebido_em)
), openings AS (
    FROM moments
    QUALIFY [marca, modelo, placa, cor]
        IS DISTINCT FROM lag([marca, modelo, placa, cor]) OVER (PARTITION BY id ORDER BY recebido_em)
)
SELECT id AS id_carro, (row_number() OVER car)::INT AS version, marca, modelo, placa, cor, recebido_em AS valid_from,
       lead(recebido_em) OVER car AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW car AS (PARTITION BY id ORDER BY recebido_em)
