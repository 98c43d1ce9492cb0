-- The trusted bank slips, as of each run date.
SELECT * FROM (
    SELECT DISTINCT ON (as_of, bank_slip_id) * EXCLUDE (run_date, standing)
    FROM run_dates JOIN ranked_bank_slips ON CAST(_ingested_at AS DATE) <= as_of ORDER BY standing
)
WHERE COLUMNS('^(bank_slip_id|source|place_id)$') IS NOT NULL
