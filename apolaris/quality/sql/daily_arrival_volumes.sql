WITH arrivals(table_name, arrival_date) AS (
    SELECT 'cargas_carro', recebido_em::DATE FROM cargas_carro
    UNION ALL SELECT 'cargas_cliente', recebido_em::DATE FROM cargas_cliente
    UNION ALL SELECT 'cargas_apolice', recebido_em::DATE FROM cargas_apolice
    UNION ALL SELECT 'cargas_sinistro', recebido_em::DATE FROM cargas_sinistro
), spans AS (
    SELECT table_name,
           least(coalesce(min(arrival_date), (SELECT min(arrival_date) FROM arrivals)), DATE '2021-06-30') AS first_day,
           greatest(max(arrival_date), DATE '2021-06-30') AS last_day
    FROM (VALUES ('cargas_carro'), ('cargas_cliente'), ('cargas_apolice'), ('cargas_sinistro')) extracts(table_name)
    LEFT JOIN arrivals USING (table_name)
    GROUP BY table_name
), days AS (
    SELECT table_name, arrival_date, count(arrivals.table_name) AS row_count
    FROM (SELECT table_name, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS arrival_date
          FROM spans)
    LEFT JOIN arrivals USING (table_name, arrival_date)
    GROUP BY ALL
)
SELECT *, CASE WHEN usual_rows IS NULL THEN 'no_baseline'
               WHEN abs(row_count - usual_rows) <= 4 * sqrt(usual_rows + 1) THEN 'usual'
               WHEN row_count >= 2 * usual_rows THEN 'high'
               WHEN 2 * row_count <= usual_rows THEN 'low'
               ELSE 'usual' END AS status
FROM (SELECT *, CASE WHEN count(*) OVER earlier = 8 THEN median(row_count) OVER earlier END AS usual_rows
      FROM days
      WINDOW earlier AS (PARTITION BY table_name, isodow(arrival_date) ORDER BY arrival_date
                         ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
