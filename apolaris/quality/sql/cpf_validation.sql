WITH numbers AS (
    SELECT DISTINCT cod_cliente, cpf, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits FROM cargas_cliente
), judged AS (
    SELECT cod_cliente, cpf, d AS cpf_digits,
           CASE WHEN cpf IS NULL THEN 'missing'
                WHEN d IS NULL THEN 'malformed'
                WHEN d = repeat(d[1], 11) THEN 'placeholder'
                WHEN list_sum(list_transform(range(1, 10), lambda i: d[i]::INT * (11 - i))) * 10 % 11 % 10 = d[10]::INT
                 AND list_sum(list_transform(range(1, 11), lambda i: d[i]::INT * (12 - i))) * 10 % 11 % 10 = d[11]::INT
                    THEN 'valid'
                ELSE 'bad_check' END AS status
    FROM (SELECT *, CASE WHEN length(digits) BETWEEN 1 AND 11 THEN lpad(digits, 11, '0') END AS d FROM numbers)
)
SELECT *, CASE WHEN status = 'valid' THEN count(DISTINCT cod_cliente) OVER (PARTITION BY cpf_digits) END
              AS clients_sharing
FROM judged
