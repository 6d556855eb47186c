SELECT *, CLEANED(local_sinistro) AS cidade, VALID_DATE(data_sinistro) AS claim_date
FROM cargas_sinistro
