-- uses: staged_claims, policy_cover
SELECT linha, cod_sinistro, carro_cod_carro, claim_date
FROM staged_claims s
WHERE carro_cod_carro IS NOT NULL AND claim_date IS NOT NULL
  AND NOT EXISTS (FROM policy_cover p
                  WHERE p.carro_cod_carro = s.carro_cod_carro AND start_date <= claim_date AND claim_date < end_date
                    AND p.recebido_em <= s.recebido_em + INTERVAL 7 DAY)
