-- uses: source_cells
WITH contents AS (
    SELECT table_name, source_id, count(*) AS row_count, count(DISTINCT content) AS versions
    FROM (SELECT table_name, source_id, row_no, list(cleaned ORDER BY column_name) AS content
          FROM source_cells GROUP BY ALL)
    GROUP BY ALL
), differences AS (
    SELECT table_name, source_id, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM (SELECT table_name, source_id, column_name FROM source_cells GROUP BY ALL HAVING count(DISTINCT [cleaned]) > 1)
    GROUP BY ALL
)
SELECT contents.*, coalesce(names, '') AS differing_columns
FROM contents LEFT JOIN differences USING (table_name, source_id)
WHERE contents.source_id IS NOT NULL AND row_count > 1
