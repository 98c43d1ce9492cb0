SELECT etapa, status, count(*) AS row_count, @count(creditos_faturados_k_wh = 0) AS zero_credits,
       @count(excecoes IS NULL) AS no_exception, count(DISTINCT excecoes) AS distinct_texts,
       @count(contains(lower(excecoes), 'cancelamento')) AS cancellation,
       @count(contains(lower(excecoes), 'energia de outras fontes')) AS other_sources,
       @count(contains(lower(excecoes), 'baixa renda')) AS low_income,
       @count(contains(lower(excecoes), 'ajuste de cobran')) AS billing_adjustment
FROM load_customer_months GROUP BY ALL
