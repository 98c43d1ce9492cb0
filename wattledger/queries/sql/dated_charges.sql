-- The trusted charges, as of each run date.
SELECT * FROM (
    SELECT DISTINCT ON (as_of, charge_id) * EXCLUDE (run_date, standing)
    FROM run_dates JOIN ranked_charges ON CAST(_ingested_at AS DATE) <= as_of ORDER BY standing
)
WHERE COLUMNS('^(charge_id|source|billing_id|place_id|disco_consumer_unit_id|reference_month)$') IS NOT NULL
