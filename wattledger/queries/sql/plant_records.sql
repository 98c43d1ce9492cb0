-- The trusted plant months in business names.
SELECT * EXCLUDE (as_of) FROM dated_plants WHERE as_of = DATE 'infinity'
