-- uses: staged_claims, insured_links
SELECT *
FROM (SELECT linha, cod_sinistro, data_sinistro, local_sinistro, carro_cod_carro,
             CASE WHEN data_sinistro IS NULL THEN 'null_date'
                  WHEN claim_date IS NULL THEN 'bad_date'
                  WHEN carro_cod_carro IS NULL THEN 'null_car'
                  WHEN carro_cod_carro NOT IN (SELECT carro_cod_carro FROM insured_links) THEN 'no_client'
                  WHEN carro_cod_carro NOT IN (SELECT id FROM cargas_carro WHERE id IS NOT NULL)
                   AND NOT (EXISTS (FROM cargas_carro WHERE marca IS NULL)
                            AND EXISTS (FROM cargas_carro WHERE modelo IS NULL)) THEN 'unknown_car'
                  WHEN cod_sinistro IS NULL THEN 'null_claim_id' END AS reason
      FROM staged_claims)
WHERE reason IS NOT NULL
