-- The trusted instant payments, as of each run date.
SELECT * FROM (
    SELECT DISTINCT ON (as_of, pix_id) * EXCLUDE (run_date, standing)
    FROM run_dates JOIN ranked_instant_payments ON CAST(_ingested_at AS DATE) <= as_of ORDER BY standing
)
WHERE COLUMNS('^(pix_id|source|billing_id|place_id)$') IS NOT NULL
