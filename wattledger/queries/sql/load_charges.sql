SELECT * EXCLUDE (as_of) FROM dated_charges WHERE as_of = DATE 'infinity'
