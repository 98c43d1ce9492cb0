-- All versions of the plant months in order of precedence; the lowest standing of a key wins.
SELECT *, row_number() OVER () AS standing FROM (FROM cleaned_plant_months ORDER BY _ingested_at DESC, COLUMNS(*) DESC)
