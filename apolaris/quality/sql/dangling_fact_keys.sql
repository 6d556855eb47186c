-- uses: load_facts
SELECT table_name, key_column, key_value, count(*) AS fact_rows, sum(qtde)::BIGINT AS measure_total
FROM (SELECT table_name, 'sk_carro' AS key_column, sk_carro AS key_value, qtde
      FROM load_facts ANTI JOIN cargas_carro ON id = sk_carro
      UNION ALL
      SELECT table_name, 'sk_cliente', sk_cliente, qtde
      FROM load_facts ANTI JOIN cargas_cliente ON cod_cliente = sk_cliente
      UNION ALL
      SELECT table_name, 'sk_data', sk_data, qtde FROM load_facts WHERE sk_data NOT BETWEEN 20000101 AND 20301231)
GROUP BY ALL
