-- uses: source_cells
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(raw) AS null_count,
       count(*) FILTER (cleaned = '') AS blank_count, count(DISTINCT raw) AS distinct_raw,
       count(DISTINCT cleaned) AS distinct_cleaned, max(length(raw))::INT AS max_length,
       first(cleaned ORDER BY holders DESC, cleaned) AS top_value, max(holders) AS top_count
FROM (SELECT *, count(cleaned) OVER (PARTITION BY table_name, column_name, cleaned) AS holders FROM source_cells)
GROUP BY table_name, column_name
