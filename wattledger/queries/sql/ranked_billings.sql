-- All versions of the billings in order of precedence; the lowest standing of a key wins.
SELECT *, row_number() OVER () AS standing
FROM (FROM cleaned_billings ORDER BY _ingested_at DESC, ingestion_time DESC, COLUMNS(*) DESC)
