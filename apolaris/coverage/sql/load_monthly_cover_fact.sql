-- uses: policy_cover, staged_claims
WITH days AS (
    FROM (SELECT *, unnest(range(greatest(start_date, DATE '2000-01-01'), least(end_date, DATE '2021-07-01'),
                                 INTERVAL 1 DAY))::DATE AS claim_date
          FROM policy_cover WHERE carro_cod_carro IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY carro_cod_carro, claim_date
                               ORDER BY start_date DESC, recebido_em DESC, cod_apolice DESC NULLS LAST,
                                        cliente_cod_cliente DESC NULLS LAST) = 1
), claimed AS (
    SELECT carro_cod_carro, claim_date, count(*) AS claims
    FROM (FROM staged_claims WHERE cod_sinistro IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY cod_sinistro ORDER BY recebido_em DESC, linha DESC) = 1)
    GROUP BY ALL
)
SELECT strftime(claim_date, '%Y%m')::INT AS cover_month, cliente_cod_cliente AS sk_cliente, carro_cod_carro AS sk_carro,
       count(*)::INT AS covered_days, bool_or(claim_date = last_day(claim_date)) AS at_month_end,
       coalesce(sum(claims), 0)::BIGINT AS claims
FROM days LEFT JOIN claimed USING (carro_cod_carro, claim_date)
GROUP BY ALL
