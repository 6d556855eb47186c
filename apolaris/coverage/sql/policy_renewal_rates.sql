-- uses: term_outcomes
SELECT strftime(end_date, '%Y%m')::INT AS end_month, count(*) AS terms,
       count(*) FILTER (outcome = 'renewed') AS renewed,
       count(*) FILTER (outcome = 'transferred') AS transferred, count(*) FILTER (outcome = 'lapsed') AS lapsed,
       renewed / terms AS renewal_rate
FROM term_outcomes
WHERE end_date <= '2021-05-31'
GROUP BY end_month
