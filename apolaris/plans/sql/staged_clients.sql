SELECT cod_cliente, cpf, recebido_em, nome AS raw_name,
       replace(replace(translate(replace(CLEANED(nome), '''', ''),
                                 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝŸÐØªº´' || chr(160),
                                 'AAAAAACEEEEIIIINOOOOOUUUUYYDOao'' '), 'Æ', 'AE'), 'Þ', 'Th') AS nome
FROM cargas_cliente
