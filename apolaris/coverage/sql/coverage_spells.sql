-- uses: policy_cover
WITH openings AS (
    SELECT DISTINCT a.carro_cod_carro, a.start_date
    FROM policy_cover a
    ANTI JOIN policy_cover b
           ON b.carro_cod_carro = a.carro_cod_carro AND b.start_date < a.start_date AND a.start_date <= b.end_date
), spells AS (
    SELECT o.carro_cod_carro, o.start_date, max(end_date) AS after_last, count(DISTINCT cod_apolice) AS policies
    FROM policy_cover p ASOF JOIN openings o ON p.carro_cod_carro = o.carro_cod_carro AND p.start_date >= o.start_date
    GROUP BY ALL
)
SELECT carro_cod_carro, (row_number() OVER car)::INT AS spell_no, start_date,
       nullif(after_last, DATE '10000-01-01') AS end_date, policies,
       (start_date - lag(after_last) OVER car)::INT AS gap_days
FROM spells
WINDOW car AS (PARTITION BY carro_cod_carro ORDER BY start_date)
