-- uses: cargas_carro, cargas_apolice, cargas_sinistro, described_claims_fact
FROM described_claims_fact
