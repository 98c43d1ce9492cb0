-- The trusted customer months, as of each run date.
SELECT * FROM (
    SELECT DISTINCT ON (as_of, numero_instalacao, mes_referencia) * EXCLUDE (run_date, standing)
    FROM run_dates JOIN ranked_customer_months ON CAST(_ingested_at AS DATE) <= as_of ORDER BY standing
)
WHERE COLUMNS('^(numero_instalacao|mes_referencia)$') IS NOT NULL
