SELECT * EXCLUDE (as_of) FROM dated_edges WHERE as_of = DATE 'infinity'
