-- The trusted rate bands, as of each run date.
SELECT * FROM (
    SELECT DISTINCT ON (as_of, id_tr, desempenho_min) * EXCLUDE (run_date, standing)
    FROM run_dates JOIN ranked_rate_bands ON CAST(_ingested_at AS DATE) <= as_of ORDER BY standing
)
WHERE COLUMNS('^(id_tr|desempenho_min|desempenho_max|tr_percentual|gerador|disco|data_inicio|data_final)$') IS NOT NULL
