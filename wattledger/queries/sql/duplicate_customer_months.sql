SELECT numero_instalacao, mes_referencia, count(*) AS row_count, count(DISTINCT _ingested_at) AS loads,
       count(DISTINCT content) AS variants, count(DISTINCT content) FILTER (age = 1) > 1 AS conflict
FROM (
    SELECT *, row(*COLUMNS(* EXCLUDE (_ingested_at))) AS content,
           rank() OVER (PARTITION BY numero_instalacao, mes_referencia ORDER BY _ingested_at DESC) AS age
    FROM cleaned_customer_months
)
WHERE numero_instalacao IS NOT NULL AND mes_referencia IS NOT NULL
GROUP BY ALL HAVING row_count > 1
