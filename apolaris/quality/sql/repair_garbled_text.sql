-- uses: source_cells
WITH judged AS (
    SELECT column_name, raw, cleaned, count(*) AS row_count,
           CASE WHEN regexp_full_match(raw, '[\x{0}-\x{ff}]*') AND regexp_matches(raw, '[\x{80}-\x{ff}]')
                THEN try(decode(unhex(array_to_string(
                         list_transform(string_split(raw, ''), lambda c: printf('%02x', unicode(c))), ''))))
                END AS repaired
    FROM source_cells
    WHERE column_name IN ('local_sinistro', 'marca', 'modelo')
    GROUP BY column_name, raw, cleaned
)
SELECT column_name, raw AS raw_value, repaired, row_count,
       EXISTS (FROM judged sound WHERE sound.column_name = g.column_name AND sound.repaired IS NULL
                                   AND sound.cleaned = CLEANED(g.repaired)) AS matches_member
FROM judged g
WHERE repaired IS NOT NULL
