-- uses: staged_claims, policy_cover
SELECT linha, cod_sinistro, s.carro_cod_carro, cod_apolice, cliente_cod_cliente,
       (claim_date - start_date)::INT AS days_since_start,
       CASE WHEN claim_date IS NULL THEN 'undated'
            WHEN s.carro_cod_carro IS NULL THEN 'no_car'
            WHEN start_date IS NOT NULL THEN 'covered'
            WHEN s.carro_cod_carro IN (SELECT carro_cod_carro FROM cargas_apolice) THEN 'out_of_cover'
            ELSE 'never_insured' END AS status
FROM staged_claims s
LEFT JOIN policy_cover p ON p.carro_cod_carro = s.carro_cod_carro AND start_date <= claim_date AND claim_date < end_date
QUALIFY row_number() OVER (PARTITION BY linha ORDER BY start_date DESC, p.recebido_em DESC, cod_apolice DESC NULLS LAST,
                                                       cliente_cod_cliente DESC NULLS LAST) = 1
