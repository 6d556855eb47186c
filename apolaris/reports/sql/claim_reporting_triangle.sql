-- uses: staged_claims
WITH lags AS (
    SELECT date_trunc('month', claim_date) AS first_day, date_diff('month', claim_date, recebido_em::DATE) AS lag,
           count(*) AS claims
    FROM (FROM staged_claims WHERE cod_sinistro IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY cod_sinistro ORDER BY recebido_em, linha) = 1)
    WHERE recebido_em < '2021-07-01' AND claim_date BETWEEN DATE '2000-01-01' AND recebido_em::DATE
    GROUP BY ALL
), grid AS (
    SELECT first_day, unnest(generate_series(0, date_diff('month', first_day, DATE '2021-06-01')))::INT AS lag_months
    FROM (SELECT DISTINCT first_day FROM lags)
)
SELECT strftime(first_day, '%Y%m')::INT AS claim_month, lag_months,
       sum(if(lag = lag_months, claims, 0))::BIGINT AS reported,
       sum(if(lag <= lag_months, claims, 0))::BIGINT AS cumulative
FROM grid JOIN lags USING (first_day)
GROUP BY ALL
