-- uses: described_claims_fact, dim_calendario
WITH totals AS (
    SELECT (3 - bit_count(grouping(ano, marca, modelo)))::INT AS depth, ano, marca, modelo,
           sum(qtde_sinistros)::BIGINT AS claims, count(DISTINCT sk_carro) AS cars
    FROM described_claims_fact JOIN dim_calendario ON id_calendario = sk_data
    GROUP BY ROLLUP (ano, marca, modelo) HAVING count(*) > 0
)
SELECT *, claims / (SELECT nullif(p.claims, 0) FROM totals p
                    WHERE p.depth = t.depth - 1 AND (p.depth < 1 OR p.ano = t.ano)
                      AND (p.depth < 2 OR p.marca IS NOT DISTINCT FROM t.marca)) AS share_of_parent
FROM totals t
