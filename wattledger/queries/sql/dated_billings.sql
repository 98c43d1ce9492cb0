-- The trusted billings, as of each run date.
SELECT * FROM (
    SELECT DISTINCT ON (as_of, billing_id) * EXCLUDE (run_date, standing)
    FROM run_dates JOIN ranked_billings ON CAST(_ingested_at AS DATE) <= as_of ORDER BY standing
)
WHERE COLUMNS('^(billing_id|source|place_id)$') IS NOT NULL
