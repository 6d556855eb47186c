SELECT d::DATE AS data, year(d)::INT AS ano, month(d)::INT AS mes, day(d)::INT AS dia,
       ['seg', 'ter', 'qua', 'qui', 'sex', 'sab', 'dom'][isodow(d)] AS nome_dia_semana,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
        'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(d)] AS nome_mes,
       strftime(d, '%Y%m%d')::INT AS id_calendario
FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(d)
