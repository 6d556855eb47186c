WITH layout(kind, id_header, other_ids, headers) AS (VALUES
    ('CargasCarro', 'ID', [], ['ID', 'Marca', 'Modelo', 'Chassi', 'Placa', 'Cor']),
    ('CargasCliente', 'CodCliente', [], ['CodCliente', 'Nome', 'CPF']),
    ('CargasApolice', 'CodApolice', ['Cliente_CodCliente', 'Carro_CodCarro'],
     ['CodApolice', 'DataInicioVigencia', 'DataFimVigencia', 'Cliente_CodCliente', 'Carro_CodCarro']),
    ('CargasSinistro', 'CodSinistro', ['Carro_CodCarro'],
     ['CodSinistro', 'DataSinistro', 'Local Sinistro', 'Carro_CodCarro'])
), decoded AS (
    SELECT *, coalesce(array_to_string(list_transform(regexp_extract_all(hex(conteudo), '..'),
                                                      lambda pair: chr(('0x' || pair)::INT)), ''), '') AS line
    FROM linhas_csv JOIN layout ON string_split(arquivo, '/')[-1] = kind || '.csv'
), split AS (
    SELECT *, regexp_full_match(line, '[ \t]*') AS is_blank,
           CASE WHEN regexp_full_match(line || ';', '(("([^"]|"")*"|[^";]*);)+')
                THEN list_transform(regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";]*);', 1),
                                    lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM decoded
), first_lines AS (
    SELECT arquivo, linha AS header_linha, fields AS header
    FROM split WHERE NOT is_blank
    QUALIFY row_number() OVER (PARTITION BY arquivo ORDER BY linha) = 1
), bound AS (
    SELECT *, map(headers, list_transform(
               list_transform(headers, lambda h: fields[list_position(header, h)]),
               lambda v: CASE WHEN v NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
                                             'None', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND',
                                             '1.#QNAN', '-1.#QNAN') THEN v END)) AS record
    FROM split LEFT JOIN first_lines USING (arquivo)
)
SELECT arquivo, linha, conteudo, kind, id_header, headers, header, fields, record,
       CASE WHEN is_blank THEN 'blank'
            WHEN linha = header_linha THEN 'header'
            WHEN fields IS NULL OR header IS NULL THEN 'broken_quoting'
            WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN len(list_filter(list_transform([id_header] || other_ids, lambda h: record[h]), lambda v:
                     v IS NOT NULL AND (NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS BIGINT) IS NULL))) > 0
                THEN 'bad_id'
            ELSE 'accepted' END AS outcome
FROM bound
