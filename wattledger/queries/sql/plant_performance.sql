SELECT * EXCLUDE (as_of) FROM dated_performance WHERE as_of = DATE 'infinity'
