SELECT * EXCLUDE (as_of) FROM dated_instruments WHERE as_of = DATE 'infinity'
