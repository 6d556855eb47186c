-- uses: judged_lines
SELECT arquivo, kind, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome <> 'accepted') AS rejected,
       count(DISTINCT id) AS distinct_ids, min(id) AS min_id, max(id) AS max_id
FROM (SELECT *, CASE WHEN outcome = 'accepted' THEN record[id_header]::BIGINT END AS id FROM judged_lines)
WHERE outcome NOT IN ('blank', 'header')
GROUP BY ALL
