-- uses: rejected_claims, fato_sinistros
WITH claim_rows AS (
    SELECT strftime(claim_date, '%Y%m')::INT AS claim_month, linha IN (SELECT linha FROM rejected_claims) AS lost,
           greatest((SELECT count(*) FROM cargas_carro WHERE id = s.carro_cod_carro), 1) AS c,
           (SELECT count(*) FROM insured_links l WHERE l.carro_cod_carro = s.carro_cod_carro) AS k
    FROM staged_claims s
)
SELECT claim_month, count(*) AS raw_rows, count(*) FILTER (lost) AS lost_rows,
       sum(if(lost, 0, c - 1))::BIGINT AS added_by_car_repeats,
       sum(if(lost, 0, c * (k - 1)))::BIGINT AS added_by_clients,
       (SELECT coalesce(sum(qtde_sinistros), 0)::BIGINT FROM fato_sinistros WHERE sk_data // 100 = claim_month)
           AS fact_total
FROM claim_rows
GROUP BY claim_month
