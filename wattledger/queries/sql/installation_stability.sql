SELECT numero_instalacao AS installation, count(*) AS month_count, min(mes_referencia) AS first_month,
       max(mes_referencia) AS last_month, count(DISTINCT usina) AS plants, count(DISTINCT gerador) AS generators,
       count(DISTINCT disco) AS utilities, greatest(plants, generators, utilities) > 1 AS moved,
       string_agg(usina, '>' ORDER BY mes_referencia) FILTER (usina IS DISTINCT FROM previous) AS plant_history
FROM (
    SELECT *, lag(usina) OVER (PARTITION BY numero_instalacao, usina IS NULL ORDER BY mes_referencia) AS previous
    FROM load_customer_months
)
GROUP BY 1
