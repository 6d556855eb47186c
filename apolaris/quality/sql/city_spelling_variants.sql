-- uses: staged_claims
WITH members AS (
    SELECT cidade, count(*) AS claim_rows,
           regexp_replace(translate(cidade, 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ', 'AAAAAACEEEEIIIINOOOOOUUUUY'),
                          '[^A-Z0-9]', '', 'g') AS skeleton
    FROM staged_claims GROUP BY cidade HAVING length(skeleton) >= 5
)
SELECT m.cidade, m.claim_rows, c.cidade AS suggested, c.claim_rows AS suggested_rows,
       levenshtein(m.skeleton, c.skeleton)::INT AS distance
FROM members m JOIN members c ON c.claim_rows >= 5 * m.claim_rows
WHERE CASE WHEN abs(length(m.skeleton) - length(c.skeleton)) <= 1 THEN levenshtein(m.skeleton, c.skeleton) <= 1 END
QUALIFY row_number() OVER (PARTITION BY m.cidade ORDER BY c.claim_rows DESC, c.cidade) = 1
