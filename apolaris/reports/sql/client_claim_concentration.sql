-- uses: fato_sinistros
SELECT sk_cliente, claims, row_number() OVER ranking AS place, rank() OVER (ORDER BY claims DESC) AS claims_rank,
       (sum(claims) OVER ranking)::BIGINT AS running_claims, running_claims / sum(claims) OVER () AS running_share
FROM (SELECT sk_cliente, sum(qtde_sinistros)::BIGINT AS claims FROM fato_sinistros GROUP BY ALL HAVING claims > 0)
WINDOW ranking AS (ORDER BY claims DESC, sk_cliente)
