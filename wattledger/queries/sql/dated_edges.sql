-- The trusted edges, as of each run date.
SELECT * FROM (
    SELECT DISTINCT ON (as_of, source, target) * EXCLUDE (run_date, standing)
    FROM run_dates JOIN ranked_edges ON CAST(_ingested_at AS DATE) <= as_of ORDER BY standing
)
WHERE COLUMNS('^(source|target)$') IS NOT NULL
