-- uses: load_dimensions, load_facts
SELECT table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(id) AS min_id, max(id) AS max_id,
       sum(qtde)::BIGINT AS measure_total
FROM (SELECT table_name, fact_id AS id, qtde FROM load_facts
      UNION ALL SELECT table_name, member_id, NULL FROM load_dimensions)
GROUP BY table_name
