-- All versions of the bank slips in order of precedence; the lowest standing of a key wins.
SELECT *, row_number() OVER () AS standing
FROM (FROM cleaned_bank_slips ORDER BY _ingested_at DESC, ingestion_time DESC, COLUMNS(*) DESC)
