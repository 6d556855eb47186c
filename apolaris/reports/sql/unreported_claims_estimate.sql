-- uses: claim_reporting_triangle
WITH factors AS (
    SELECT a.lag_months, coalesce(sum(b.cumulative) / nullif(sum(a.cumulative), 0), 1) AS factor
    FROM claim_reporting_triangle a
    JOIN claim_reporting_triangle b ON b.claim_month = a.claim_month AND b.lag_months = a.lag_months + 1
    GROUP BY ALL
)
SELECT claim_month, reported, coalesce(product(factor), 1) AS development, reported * development AS expected_total
FROM (SELECT claim_month, max(cumulative) AS reported, max(lag_months) AS last_lag
      FROM claim_reporting_triangle GROUP BY ALL)
LEFT JOIN factors ON lag_months >= last_lag
GROUP BY claim_month, reported
