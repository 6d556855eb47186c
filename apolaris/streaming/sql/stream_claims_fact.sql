-- uses: described_claims_fact
SELECT sk_data, cidade, sk_carro_marca, sk_carro_modelo, sk_cliente, sk_carro, qtde_sinistros FROM described_claims_fact
