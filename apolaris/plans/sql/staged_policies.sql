SELECT *,
       (data_inicio_vigencia IS NULL OR start_date IS NOT NULL)
           AND (data_fim_vigencia IS NULL OR end_date IS NOT NULL) AS readable
FROM (SELECT *, VALID_DATE(data_inicio_vigencia) AS start_date, VALID_DATE(data_fim_vigencia) AS end_date
      FROM cargas_apolice)
