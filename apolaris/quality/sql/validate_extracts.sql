-- uses: staged_claims, staged_policies
SELECT rule_name, rows_checked, failures, failures = 0 AS passed, example
FROM (SELECT 'cars_not_empty', count(*), (count(*) = 0)::BIGINT, NULL FROM cargas_carro
      UNION ALL SELECT 'clients_not_empty', count(*), (count(*) = 0)::BIGINT, NULL FROM cargas_cliente
      UNION ALL SELECT 'claims_not_empty', count(*), (count(*) = 0)::BIGINT, NULL FROM cargas_sinistro
      UNION ALL SELECT 'claim_date_present', count(*), count(*) - count(data_sinistro), NULL FROM cargas_sinistro
      UNION ALL SELECT 'claim_date_valid', count(*), count(data_sinistro) - count(claim_date),
                       min(data_sinistro) FILTER (claim_date IS NULL) FROM staged_claims
      UNION ALL SELECT 'policy_start_valid', count(*), count(data_inicio_vigencia) - count(start_date),
                       min(data_inicio_vigencia) FILTER (start_date IS NULL) FROM staged_policies
      UNION ALL SELECT 'policy_end_valid', count(*), count(data_fim_vigencia) - count(end_date),
                       min(data_fim_vigencia) FILTER (end_date IS NULL) FROM staged_policies
     ) AS rules(rule_name, rows_checked, failures, example)
