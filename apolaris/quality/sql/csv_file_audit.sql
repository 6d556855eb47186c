-- uses: judged_lines
SELECT arquivo,
       coalesce(array_to_string(list_sort(list_filter(headers, lambda h: NOT list_contains(found, h))), ','), '')
           AS missing_columns,
       len(list_filter(found, lambda h: NOT list_contains(headers, h)))::INT AS extra_columns,
       * EXCLUDE (arquivo, headers, found)
FROM (SELECT arquivo, headers, coalesce(header, []) AS found,
             count(*) FILTER (outcome = 'blank') AS blank_lines,
             count(*) FILTER (outcome NOT IN ('blank', 'header')) AS data_lines,
             count(*) FILTER (outcome = 'broken_quoting') AS broken_quoting,
             count(*) FILTER (outcome = 'too_many_fields') AS too_many_fields,
             count(*) FILTER (outcome = 'bad_id') AS bad_id,
             count(*) FILTER (outcome = 'accepted') AS accepted,
             count(*) FILTER (outcome = 'accepted' AND len(fields) < len(header)) AS short_lines,
             count(*) FILTER (length(try(decode(conteudo))) < octet_length(conteudo)) AS utf8_lines
      FROM judged_lines GROUP BY ALL)
