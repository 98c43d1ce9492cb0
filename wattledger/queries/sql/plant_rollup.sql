SELECT * EXCLUDE (as_of) FROM dated_rollup WHERE as_of = DATE 'infinity'
