-- The trusted plant months, as of each run date.
SELECT * FROM (
    SELECT DISTINCT ON (as_of, usina, mes_referencia) * EXCLUDE (run_date, standing)
    FROM run_dates JOIN ranked_plant_months ON CAST(_ingested_at AS DATE) <= as_of ORDER BY standing
)
WHERE COLUMNS('^(usina|mes_referencia|gerador|disco)$') IS NOT NULL
