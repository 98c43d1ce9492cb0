-- All versions of the rate bands in order of precedence; the lowest standing of a key wins.
SELECT *, row_number() OVER () AS standing FROM (FROM cleaned_rate_bands ORDER BY _ingested_at DESC, COLUMNS(*) DESC)
